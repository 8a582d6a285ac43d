"""Actuarial inputs by age and sex, computed from prepared members.

``age`` is the repaired age ``age_corr`` (a double; a fractional repaired age
is a group of its own). Population totals are one-row aggregates of the small
grouped result, broadcast back; no operator collects anything to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestats import schema as S
from carestats.operators.generic import require_columns

AGE = "age_corr"

# Columns each input needs from the prepared members (checked before any plan is built).
REQUIRED = {
    "active_headcount": [AGE, "sexe", "adherent_actif", "assiette_cotisation_annualisee"],
    "retired_headcount": [AGE, "sexe", "adherent_retraite", "assiette_cotisation"],
    "survivor_headcount": [AGE, "sexe", "adherent_conjoint_survivant", "assiette_cotisation"],
    "dormant_headcount": [AGE, "sexe"],
    "new_actives": [AGE, "sexe", "adherent_nvx_actif", "assiette_cotisation"],
    "activity_density": [AGE, "sexe", "adherent_ancien_actif"],
    "child_sex_ratio": [AGE, "sexe", "type_beneficiaire"],
    "ald_prevalence": [AGE, "sexe", "is_ALD"],
    "base_distribution_actives": [AGE, "sexe", "adherent_actif", "assiette_cotisation"],
    "base_distribution_pensioners": [AGE, "sexe", "adherent_retraite", "adherent_conjoint_survivant", "assiette_cotisation"],
}


def _known() -> Column:
    return F.col(AGE).isNotNull() & F.col("sexe").isNotNull()


def headcount(
    prepared: DataFrame,
    population: Column | None,
    count_name: str,
    mean_name: str | None = None,
    mean_source: str | None = None,
) -> DataFrame:
    """Headcount by (age, sexe) with rows of unknown age or sex spread pro rata.

    n = rows per group; nb = population rows with unknown age or sex;
    headcount = n x (1 + nb / sum n), so the column sums to the population.
    The mean column, when asked for, averages ``mean_source`` over the group.
    """
    pop = prepared if population is None else prepared.filter(population)
    aggs = [F.count(F.lit(1)).alias("n")]
    if mean_name:
        aggs.append(F.avg(mean_source).alias(mean_name))
    grouped = pop.groupBy(F.col(AGE).alias("age"), "sexe").agg(*aggs)
    known = F.col("age").isNotNull() & F.col("sexe").isNotNull()
    totals = grouped.agg(
        F.sum(F.when(known, F.col("n"))).alias("__tot"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("__nb"),
    )
    out = grouped.filter(known).crossJoin(F.broadcast(totals))  # one row
    cols = [
        "age",
        "sexe",
        (F.col("n") * (F.lit(1.0) + F.col("__nb") / F.col("__tot"))).alias(count_name),
    ]
    if mean_name:
        cols.append(mean_name)
    return out.select(*cols)


def active_headcount(prepared: DataFrame) -> DataFrame:
    """Active contributors: headcount and mean annualised salary."""
    require_columns(prepared, REQUIRED["active_headcount"], "active headcount")
    return headcount(
        prepared, F.col("adherent_actif") == 1, "effectifs_actifs_cotisants",
        "salaire_moyen", "assiette_cotisation_annualisee",
    )


def retired_headcount(prepared: DataFrame) -> DataFrame:
    """Retired and invalid holders: headcount and mean pension."""
    require_columns(prepared, REQUIRED["retired_headcount"], "retired headcount")
    return headcount(
        prepared, F.col("adherent_retraite") == 1, "effectifs_retraites",
        "pension_moyenne", "assiette_cotisation",
    )


def survivor_headcount(prepared: DataFrame) -> DataFrame:
    """Surviving spouses: headcount and mean pension."""
    require_columns(prepared, REQUIRED["survivor_headcount"], "survivor headcount")
    return headcount(
        prepared, F.col("adherent_conjoint_survivant") == 1, "effectifs_conjoints_survivants",
        "pension_moyenne", "assiette_cotisation",
    )


def dormant_headcount(prepared: DataFrame) -> DataFrame:
    """The whole member base (dormant input): headcount only."""
    require_columns(prepared, REQUIRED["dormant_headcount"], "dormant headcount")
    return headcount(prepared, None, "effectifs_dormants")


def new_actives(prepared: DataFrame, age_min: int = 18, age_max: int = 65) -> DataFrame:
    """Members who joined as active contributors in the year, aged
    ``age_min``..``age_max``: headcount (unknown sex spread pro rata), weight
    (shares summing to 1) and mean raw base."""
    require_columns(prepared, REQUIRED["new_actives"], "new actives")
    pop = prepared.filter((F.col("adherent_nvx_actif") == 1) & F.col(AGE).between(age_min, age_max))
    grouped = pop.groupBy(F.col(AGE).alias("age"), "sexe").agg(
        F.count(F.lit(1)).alias("n"), F.avg("assiette_cotisation").alias("salaire_moyen")
    )
    known = F.col("sexe").isNotNull()
    totals = grouped.agg(
        F.sum(F.when(known, F.col("n"))).alias("__tot"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("__nb"),
    )
    effectif = F.col("n") * (F.lit(1.0) + F.col("__nb") / F.col("__tot"))
    return (
        grouped.filter(known)
        .crossJoin(F.broadcast(totals))  # one row
        .select(
            "age",
            "sexe",
            effectif.alias("effectif"),
            (effectif / (F.col("__tot") + F.col("__nb"))).alias("poids"),
            "salaire_moyen",
        )
    )


def population_headcounts(prepared: DataFrame, age_min: int = 18, age_max: int = 65) -> DataFrame:
    """The headcounts of the five populations (``input_name``) by age and sex, in one pass.

    The same figures as the headcount column of each input on its own.
    """
    populations = {
        "actives": F.col("adherent_actif") == 1,
        "new_actives": (F.col("adherent_nvx_actif") == 1) & F.col(AGE).between(age_min, age_max),
        "retired": F.col("adherent_retraite") == 1,
        "survivors": F.col("adherent_conjoint_survivant") == 1,
        "dormant": F.lit(True),
    }
    counts = prepared.groupBy(F.col(AGE).alias("age"), "sexe").agg(
        *[F.count_if(member).alias(name) for name, member in populations.items()]
    )
    entries = [F.struct(F.lit(name).alias("input_name"), F.col(name).alias("n")) for name in populations]
    known = F.col("age").isNotNull() & F.col("sexe").isNotNull()
    whole = Window.partitionBy("input_name")
    total, placed = F.sum("n").over(whole), F.sum(F.when(known, F.col("n"))).over(whole)
    return (
        counts.select("age", "sexe", F.inline(F.array(*entries))).where("n > 0")
        .select("input_name", "age", "sexe", (F.col("n") * (total / placed)).alias("effectif"))
        .where(known)
    )


def activity_density(prepared: DataFrame) -> DataFrame:
    """Former active contributors: mean share of the year worked (months / 12), the whole
    year when the months are not in the extract."""
    require_columns(prepared, REQUIRED["activity_density"], "activity density")
    pop = prepared.filter((F.col("adherent_ancien_actif") == 1) & _known())
    share = F.col("nombre_mois") / 12 if "nombre_mois" in prepared.columns else F.lit(1.0)
    return pop.groupBy(F.col(AGE).alias("age"), "sexe").agg(F.avg(share).alias("densite_travail"))


def child_sex_ratio(prepared: DataFrame) -> DataFrame:
    """Share of boys among children (type Enfant) by age; unknown sex stays
    in the denominator."""
    require_columns(prepared, REQUIRED["child_sex_ratio"], "child sex ratio")
    pop = prepared.filter((F.col("type_beneficiaire") == S.CHILD) & F.col(AGE).isNotNull())
    return pop.groupBy(F.col(AGE).alias("age")).agg(
        F.count_if(F.col("sexe") == "M").alias("N_H"),
        F.count(F.lit(1)).alias("N"),
    ).withColumn("taux_masc", F.col("N_H") / F.col("N"))


def ald_prevalence(members_flags: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Chronic-illness prevalence by age and sex.

    Agreement holders missing from the member base (``unmatched``: one row
    with n_unmatched and n_right) are spread over the groups pro rata of
    their flagged members.
    """
    require_columns(members_flags, REQUIRED["ald_prevalence"], "ald prevalence")
    grouped = members_flags.filter(_known()).groupBy(F.col(AGE).alias("age"), "sexe").agg(
        F.count_if(F.col("is_ALD") == 1).alias("__n1"),
        F.count_if(F.col("is_ALD") == 0).alias("N_NALD"),
    )
    n1 = F.col("__n1")
    spread = F.coalesce(F.try_divide(F.col("n_unmatched") * n1, F.col("n_right")), F.lit(0.0))
    n_ald = (n1 + spread).cast("double")
    return (
        grouped.crossJoin(F.broadcast(unmatched.select("n_unmatched", "n_right")))  # one row
        .withColumn("N_ALD", n_ald)
        .withColumn("taux_prevalence_ALD", F.col("N_ALD") / (F.col("N_ALD") + F.col("N_NALD")))
        .select(
            "age", "sexe", "N_ALD", "N_NALD", "taux_prevalence_ALD",
            (F.lit(1.0) - F.col("taux_prevalence_ALD")).alias("taux_nonALD_nvx_entrants"),
        )
    )


def base_distribution(prepared: DataFrame, population: Column, bucket_name: str) -> DataFrame:
    """Distribution of bases around the mean of their (age, sexe) cell.

    r = least(300, 5 x round(round(100 x base / cell mean) / 5)), halves away
    from zero; a missing base or undefined ratio lands in 300. Output: share
    of the sex's population per (r, sexe), summing to 1 per sex.
    """
    pop = prepared.filter(population & _known()).select(
        F.col(AGE).alias("age"), "sexe", "assiette_cotisation"
    )
    means = pop.groupBy("age", "sexe").agg(F.avg("assiette_cotisation").alias("__mean"))
    # One row per age and sex, whatever the population: small enough to broadcast.
    with_mean = pop.join(F.broadcast(means), ["age", "sexe"], "left")
    ratio = F.try_divide(F.lit(100.0) * F.col("assiette_cotisation"), F.col("__mean"))
    r = F.least(F.lit(300.0), F.lit(5.0) * F.round(F.round(ratio) / 5))
    buckets = with_mean.groupBy(r.alias(bucket_name), "sexe").agg(F.count(F.lit(1)).alias("__rows"))
    # A window over the buckets, not over the members.
    of_sex = F.sum("__rows").over(Window.partitionBy("sexe"))
    return buckets.select(bucket_name, "sexe", (F.col("__rows") / of_sex).alias("share"))


def base_distribution_actives(prepared: DataFrame) -> DataFrame:
    require_columns(prepared, REQUIRED["base_distribution_actives"], "base distribution actives")
    return base_distribution(prepared, F.col("adherent_actif") == 1, "r_assiette")


def base_distribution_pensioners(prepared: DataFrame) -> DataFrame:
    require_columns(prepared, REQUIRED["base_distribution_pensioners"], "base distribution pensioners")
    pop = (F.col("adherent_retraite") == 1) | (F.col("adherent_conjoint_survivant") == 1)
    return base_distribution(prepared, pop, "r_pension")


def population_missing(prepared: DataFrame, age_min: int = 18, age_max: int = 65) -> DataFrame:
    """Rows of each input population and those dropped for unknown age or sex,
    all populations in one pass."""
    pops = {
        "actives": F.col("adherent_actif") == 1,
        "new_actives": (F.col("adherent_nvx_actif") == 1) & F.col(AGE).between(age_min, age_max),
        "former_actives": F.col("adherent_ancien_actif") == 1,
        "retired": F.col("adherent_retraite") == 1,
        "survivors": F.col("adherent_conjoint_survivant") == 1,
        "everyone": F.lit(True),
    }
    missing = ~_known()
    aggs = []
    for name, cond in pops.items():
        aggs.append(F.count_if(cond).alias(f"{name}__rows"))
        aggs.append(F.count_if(cond & missing).alias(f"{name}__missing"))
    wide = prepared.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("population"),
                F.col(f"{name}__rows").alias("n_rows"),
                F.col(f"{name}__missing").alias("n_missing"),
            )
            for name in pops
        ]
    )
    return wide.select(F.inline(entries))
