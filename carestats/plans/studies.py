"""Studies over current records: each takes ``(spark, source_dir)`` and returns a lazy DataFrame.

Extracts repeat lines and members that were sent again. These queries work on one current
version of each, or measure what the repetitions change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats.operators import care, claims, consumption, costs, deliveries, history, inputs, joins, likely, members, outlook, smoothing, typed
from carestats.plans.graph import Extracts
from carestats.session import new_run_dir
from carestats.sources.extracts import read_member_log
from carestats.sources.person_tables import KEYS, write_by_person


def _with_current_lines(spark: SparkSession, source_dir: str) -> Extracts:
    """The extracts with one version of each claim line, chosen before any cut-off."""
    x = Extracts(spark, source_dir)
    x.claims_cutoff = claims.claims_cutoff(claims.current_lines(claims.emptied_after(x.typed_claims, x.year)), x.year)
    x.typed_claims = claims.current_lines(x.typed_claims)
    return x


def claims_deduplicated_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-pharmacy consumption per thousand exposed, from the current version of each line."""
    x = _with_current_lines(spark, source_dir).store_joined("claims")
    return consumption.frequency(x.act_matrix, x.claim_exposure)


def late_claims_ultimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts received by the year end per quarter of care, and their estimated final amounts."""
    return costs.ultimate_amounts(_with_current_lines(spark, source_dir).typed_claims)


def member_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members by status at both ends of the year: retirements, widowhoods, exits and entries."""
    return history.member_movements(typed.typed_member_log(read_member_log(spark, source_dir)))


def cost_per_insured(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursed cost of the year per insured person, those without claims included."""
    x = _with_current_lines(spark, source_dir)
    log = typed.typed_member_log(read_member_log(spark, source_dir))
    persons = history.records_at(log, {"record": f"{x.year + 1}-01-01"}).select(
        "id_beneficiaire", "record.sexe", history.age_band(F.col("record.dnaissance"), x.year).alias("age_q")
    ).dropna()
    flagged = persons.join(x.ald_flag, F.col("id_beneficiaire") == F.col("id_beneficiaire_ald"), "left")
    of_year = x.claims_cutoff.where(F.col("annee_date_debut_soin") == x.year)
    return costs.cost_per_insured(flagged.fillna(0, ["is_ALD"]), of_year)


def members_current_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcounts over all member records sent, against those over one current row per person."""
    records = typed.typed_members(read_member_log(spark, source_dir))
    sources = {"effectif_envois": records, "effectif_courant": members.current_members(records)}
    counts = None
    for name, rows in sources.items():
        part = inputs.population_headcounts(members.prepare_members(rows, INVENTORY_YEAR)).withColumn("source", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    sums = [F.coalesce(F.sum(F.when(F.col("source") == n, F.col("effectif"))), F.lit(0.0)).alias(n) for n in sources]
    return counts.groupBy("input_name", (F.floor(F.col("age") / 5) + 1).alias("age_q"), "sexe").agg(*sums).withColumn(
        "inflation", F.try_divide("effectif_envois", "effectif_courant")
    )


def claims_ald_at_care(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared claim lines flagged by the chronic-illness agreements valid on the day of care."""
    x = Extracts(spark, source_dir)
    flagged = care.flag_illness_at_care(x.prepared_claims, x.typed_agreements, x.year)
    # One row per person under agreement: merged, so that no machine holds them all.
    return flagged.join(x.ald_flag.hint("merge"), F.col("id_beneficiaire_c") == F.col("id_beneficiaire_ald"), "left").select(
        "id_prestation", "id_beneficiaire_c", "date_debut_soin", "code_acte", "montant_rembourse",
        F.coalesce("is_ALD", F.lit(0)).alias("is_ALD"), "is_ALD_soin", "codes_ald",
    )


def illness_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and days under agreement per chronic illness and year, and the cost of care on these days."""
    x = _with_current_lines(spark, source_dir)
    return care.illness_costs(x.typed_agreements, x.claims_cutoff, x.year - 2, x.year)


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of care of every person in the claims, with their cost."""
    return care.care_episodes(_with_current_lines(spark, source_dir).claims_cutoff)


def likely_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of claims, drugs and agreements that no member carries, with the one member id a typing error away."""
    x, carried = Extracts(spark, source_dir), None
    for name, column in {"prestations": "id_beneficiaire_c", "delivrances": "id_beneficiaire_m", "accords_ald": "id_beneficiaire_ald"}.items():
        ids = x.raw(name).select(F.col(column).alias("id_inconnu"))
        carried = ids if carried is None else carried.unionByName(ids)
    return likely.likely_members(carried.where("id_inconnu IS NOT NULL"), x.raw("affilies"))


def smoothed_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-pharmacy consumption per thousand exposed, smoothed over age."""
    x = Extracts(spark, source_dir).store_joined("claims")
    return smoothing.smooth_over_age(consumption.frequency(x.act_matrix, x.claim_exposure), x.claim_exposure)


def deliveries_profile(spark: SparkSession, source_dir: str, profile_path: str | None = None) -> DataFrame:
    """The running profile of the member files received, after adding those of ``source_dir``."""
    path = profile_path or new_run_dir(spark, "deliveries_profile")
    deliveries.add_deliveries(typed.typed_member_log(read_member_log(spark, source_dir)), path)
    return deliveries.running_profile(spark, path)


def store_by_person(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Current members with their cell, current claims of the year and drugs, stored by person for repeated joins."""
    x = _with_current_lines(spark, source_dir)
    current = members.current_members(x.typed_members.where("id_beneficiaire IS NOT NULL"))
    flagged = joins.members_ald(members.prepare_members(current, x.year), x.ald_flag)
    lines = {"claims": (x.claims_cutoff, "id_beneficiaire_c"), "drugs": (x.typed_drugs, "id_beneficiaire_m")}
    return write_by_person(flagged, lines, new_run_dir(spark, "by_person", output_dir))


def care_and_drug_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons of each cell with care, drugs or both, and what was reimbursed for either."""
    stored = store_by_person(spark, source_dir)
    return costs.care_and_drug_costs(stored["members"], stored["claims"], stored["drugs"], KEYS)


def cost_change_by_act(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the reimbursed cost of each act changed between the last two years."""
    log = typed.typed_member_log(read_member_log(spark, source_dir))
    current = claims.current_lines(Extracts(spark, source_dir).typed_claims)
    return costs.cost_changes(current, history.insured_at(log, [f"{INVENTORY_YEAR}-01-01", f"{INVENTORY_YEAR + 1}-01-01"]))


def next_year_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each insured person's cost of the year as predicted at the end of the year before, and as it came."""
    x = Extracts(spark, source_dir)
    log = typed.typed_member_log(read_member_log(spark, source_dir))
    return outlook.next_year_costs(log, x.typed_agreements, x.typed_claims, x.year)


def population_cost_projection(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, last_year: int = INVENTORY_YEAR + 10
) -> DataFrame:
    """The insured population and its yearly cost until ``last_year``, as the last year's movements go on.

    The few rows of each year's population are written before the next year starts from them.
    """
    out = new_run_dir(spark, "population_projection", output_dir)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    log = typed.typed_member_log(read_member_log(spark, source_dir))
    moves = stored(outlook.movements_by_age(log), "movements")
    rates, entrants = stored(outlook.movement_rates(moves), "rates"), stored(outlook.first_population(moves, only_new=True), "entrants")
    population = outlook.first_population(moves)
    for year in range(INVENTORY_YEAR, last_year + 1):
        population = stored(population, f"populations/annee={year}")
        population = outlook.next_population(population, rates, entrants)
    projected = outlook.population_costs(spark.read.parquet(f"{out}/populations"), cost_per_insured(spark, source_dir))
    return stored(projected, "projection")
