"""What care costs: yearly cost per insured person, and the claims still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats import schema as S
from carestats.operators.claims import claims_cutoff, effective_quantity, is_pharmacy

OTHER = "Autre"
KINDS_OF_CARE = (S.PHARMACY_LABEL, *S.TYPES_ACTE, OTHER)


def kind_of_care() -> Column:
    """Pharmacy by its act codes, else the act type, else other."""
    known = F.when(F.col("type_acte").isin(*S.TYPES_ACTE), F.col("type_acte"))
    return F.when(is_pharmacy(F.col("code_acte")), S.PHARMACY_LABEL).otherwise(F.coalesce(known, F.lit(OTHER)))


def cost_per_insured(persons: DataFrame, claims: DataFrame) -> DataFrame:
    """Reimbursed cost per insured person by illness flag, sex, age band and kind of care.

    ``persons`` has one row per person (``id_beneficiaire``, ``is_ALD``, ``sexe``, ``age_q``);
    those without claims count too. Claims become one row per person before the join, so a
    person with very many lines costs no more there than any other.
    """
    kind = kind_of_care()
    spent = claims.groupBy("id_beneficiaire_c").agg(*[
        column for i, name in enumerate(KINDS_OF_CARE) for column in (
            F.count_if(kind == name).alias(f"lines{i}"),
            F.sum(F.when(kind == name, F.col("montant_rembourse"))).alias(f"amount{i}"),
        )
    ])
    cells = (
        persons.join(spent, persons["id_beneficiaire"] == spent["id_beneficiaire_c"], "left")
        .groupBy("is_ALD", "sexe", "age_q")
        .agg(F.count(F.lit(1)).alias("n_assures"), *[
            F.struct(
                F.lit(name).alias("poste"),
                F.count_if(F.col(f"lines{i}") > 0).alias("n_consommants"),
                F.coalesce(F.sum(f"amount{i}"), F.lit(0.0)).alias("montant"),
            ).alias(f"kind{i}") for i, name in enumerate(KINDS_OF_CARE)
        ])
    )
    kinds = F.array(*[f"kind{i}" for i in range(len(KINDS_OF_CARE))])
    return cells.select("is_ALD", "sexe", "age_q", "n_assures", F.inline(kinds)).select(
        "is_ALD", "sexe", "age_q", "poste", "n_assures", "n_consommants", "montant",
        (F.col("montant") / F.col("n_assures")).alias("cout_moyen"),
    )


def _quarter(day: str) -> Column:
    """Calendar quarters since year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def ultimate_amounts(current: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Chain ladder: what each quarter of care will cost once its late claims have arrived.

    Amounts are summed by quarter of care and delay in quarters until reception. The factor of a
    delay is how much all older quarters grew from it to the next one; a quarter's amount so far
    is multiplied by the factors of the delays still ahead of it. After the first sum all frames
    have at most one row per pair of quarters.
    """
    last = year * 4 + 3
    received = current.where(
        (F.col("date_debut_soin") <= F.col("date_reception"))
        & (F.col("date_reception") <= F.lit(f"{year}-12-31").cast("date"))
    )
    sums = received.groupBy(
        _quarter("date_debut_soin").alias("care"), (_quarter("date_reception") - _quarter("date_debut_soin")).alias("delay")
    ).agg(F.coalesce(F.sum("montant_rembourse"), F.lit(0.0)).alias("amount"))
    triangle = (
        sums.groupBy("care").agg(F.map_from_entries(F.collect_list(F.struct("delay", "amount"))).alias("amounts"))
        .select("care", "amounts", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("care"))).alias("delay"))
        .select("care", "delay", F.coalesce(F.try_element_at("amounts", F.col("delay")), F.lit(0.0)).alias("amount"))
    )
    by_delay = Window.partitionBy("care").orderBy("delay")
    paid = triangle.withColumn("paid", F.sum("amount").over(by_delay)).withColumn("next", F.lead("paid").over(by_delay))
    growth = paid.where("next is not null").groupBy("delay").agg(F.sum("next").alias("next"), F.sum("paid").alias("paid"))
    ahead = Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(F.col("paid") == 0, 1.0).otherwise(F.try_divide("next", "paid"))
    factors = growth.select("delay", F.product(step).over(ahead).alias("facteur"))
    so_far = paid.where(F.col("delay") == F.lit(last) - F.col("care")).select("care", "delay", F.col("paid").alias("montant_recu"))
    factor = F.coalesce("facteur", F.lit(1.0))
    return so_far.join(factors, "delay", "left").select(
        F.make_date(F.floor(F.col("care") / 4).cast("int"), (F.col("care") % 4 * 3 + 1).cast("int"), F.lit(1)).alias("trimestre_soin"),
        "montant_recu", factor.alias("facteur"), (F.col("montant_recu") * factor).alias("montant_ultime"),
    )


def cost_changes(current: DataFrame, insured: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Reimbursed cost per act in ``year`` and the year before, and what changed it.

    ``current`` has one row per claim line; each year is seen as at its own end. ``insured`` is one
    row with the persons insured at the start and the end of ``year``. The effects of population,
    quantity per person and amount per unit add up to the change. An act without quantity before,
    or without anyone insured, changes by quantity alone.
    """
    last_seen = F.year(F.greatest("date_debut_soin", "date_reception", "date_liquidation"))
    lines = effective_quantity(claims_cutoff(current, year)).where(
        (F.col("annee_date_debut_soin") == year) | ((F.col("annee_date_debut_soin") == year - 1) & (last_seen == year - 1))
    )
    before = F.col("annee_date_debut_soin") == year - 1
    sums = {"m0": (before, "montant_rembourse"), "m1": (~before, "montant_rembourse"), "q0": (before, "quantite_calcule"), "q1": (~before, "quantite_calcule")}
    acts = lines.groupBy("code_acte").agg(*[
        F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast("double").alias(name) for name, (when, value) in sums.items()
    ])
    known = (F.col("q0") != 0) & (F.col("n0") != 0)
    m0, m1 = F.col("m0"), F.col("m1")
    same_use, same_price = m0 * F.try_divide("n1", "n0"), m0 * F.try_divide("q1", "q0")
    return acts.crossJoin(F.broadcast(insured)).select(  # one row
        "code_acte", m0.alias(f"montant_{year - 1}"), m1.alias(f"montant_{year}"),
        F.round(F.when(known, same_use - m0).otherwise(0.0), 6).alias("effet_population"),
        F.round(F.when(known, same_price - same_use).otherwise(m1 - m0), 6).alias("effet_recours"),
        F.round(F.when(known, m1 - same_price).otherwise(0.0), 6).alias("effet_prix"),
    )


def care_and_drug_costs(members: DataFrame, care: DataFrame, drugs: DataFrame, keys: list[str]) -> DataFrame:
    """Per sex, age band and illness flag: persons, those with care, drugs or both, and their cost.

    ``keys`` are the columns that the three tables are stored by, the person first. Lines are
    summed and joined by them; only one row per person and part is shuffled.
    """
    cell = ["sexe", "age_q", "is_ALD"]
    rows = members.select(*keys, *cell)
    for name, lines, amount in (("soins", care, "montant_rembourse"), ("medicaments", drugs, "montant_rembourse_m")):
        sums = lines.groupBy(keys).agg(F.count("*").alias(f"n_{name}"), F.sum(amount).alias(f"montant_{name}"))
        rows = rows.join(sums, keys, "left")
    figures = ["n_soins", "n_medicaments", "montant_soins", "montant_medicaments"]
    persons = rows.groupBy(keys[0], *cell).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
    treated, supplied = F.col("n_soins") > 0, F.col("n_medicaments") > 0
    return persons.groupBy(cell).agg(
        F.count("*").alias("n_personnes"), F.count_if(treated).alias("n_avec_soins"), F.count_if(supplied).alias("n_avec_medicaments"),
        F.count_if(treated & supplied).alias("n_avec_les_deux"), *[F.sum(c).alias(c) for c in figures[2:]],
    )
