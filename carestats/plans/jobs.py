"""Whole jobs: read the extracts, prepare them, compute the inputs and write
them. Text outputs are sorted by their keys when written (a sort only at the
output boundary, on small result tables). Each job takes the folder of extracts and an optional output folder;
without one it writes under the session's shared checkpoint folder. Every run
writes into a fresh folder of its own, so a rerun replaces nothing in place
and never appends to an earlier run; the DataFrame returned reads back what
this run wrote (which also cuts the lineage of later steps).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats import schema as S
from carestats.operators import claims as claim_ops
from carestats.operators import consumption, inputs, layout
from carestats.plans.counted import write_counted
from carestats.plans.graph import Extracts
from carestats.session import new_run_dir
from carestats.sources.delimited import write_delimited


PARALLEL_WRITES = 4
"""Independent outputs written at the same time: Spark runs jobs submitted
from several driver threads side by side, which fills the cluster when each
output alone needs few tasks."""


def _run_all(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent write steps concurrently; return their read-back frames."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_text(df: DataFrame, path: str) -> DataFrame:
    """Write ';'-separated text with a header and read it back with the
    written schema."""
    write_delimited(df, path)
    return (
        df.sparkSession.read.schema(df.schema)
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def prepare_members(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Read, type and derive the member extract; write the prepared table."""
    out = new_run_dir(spark, "prepare_members", output_dir)
    return _write_parquet(Extracts(spark, source_dir, year).prepared_members, f"{out}/members")


def prepare_claims(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Read, type and cut off the claim extract at the year end, compute the
    measures; write the prepared table and, beside it, the late-claim rates.

    The lines are read once: the rates are counted while the table is written, as is the mean
    reimbursement rate, which tells percentages from fractions. Only if the rates turn out to be
    fractions is the table written again.
    """
    typed = Extracts(spark, source_dir, year).typed_claims
    out = new_run_dir(spark, "prepare_claims", output_dir)
    kept_rate = F.when(claim_ops.reached_by(typed, year), F.col("taux_remboursement"))
    figures = claim_ops.late_claim_counts(typed, year) | {"mean_rate": F.avg(kept_rate)}
    for scale in ("percent", "fraction"):
        table, counts = write_counted(
            typed, f"{out}/claims_{scale}", figures, lambda rows, scale=scale: claim_ops.prepare_claims(rows, year, scale)
        )
        if (counts.first().mean_rate or 0) > 1:
            break
    _write_parquet(claim_ops.late_shares(counts), f"{out}/late_claim_rates")
    return table


def prepare_drugs(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read and type the drug extract, compute the measures; write it."""
    out = new_run_dir(spark, "prepare_drugs", output_dir)
    return _write_parquet(Extracts(spark, source_dir).prepared_drugs, f"{out}/drugs")


# Exports ---------------------------------------------------------------------

POPULATION_INPUTS = ("actives", "new_actives", "retired", "survivors", "dormant")


def population_table(prepared: DataFrame) -> DataFrame:
    """The five headcount inputs laid out by age, one row per (input, age)."""
    specs = {
        "actives": (inputs.active_headcount(prepared), "effectifs_actifs_cotisants", "salaire_moyen", None),
        "new_actives": (inputs.new_actives(prepared), "effectif", "salaire_moyen", "poids"),
        "retired": (inputs.retired_headcount(prepared), "effectifs_retraites", "pension_moyenne", None),
        "survivors": (inputs.survivor_headcount(prepared), "effectifs_conjoints_survivants", "pension_moyenne", None),
        "dormant": (inputs.dormant_headcount(prepared), "effectifs_dormants", None, None),
    }
    out = None
    for name, (df, eff, mean, weight) in specs.items():
        measures = {eff: "eff"}
        if mean:
            measures[mean] = "moy"
        if weight:
            measures[weight] = "poids"
        wide = layout.densify_by_sex(df, measures)
        for prefix in ("moy", "poids"):
            for suffix in layout.SEX_SUFFIX.values():
                if f"{prefix}_{suffix}" not in wide.columns:
                    wide = wide.withColumn(f"{prefix}_{suffix}", F.lit(None).cast("double"))
        part = wide.select(
            F.lit(name).alias("input_name"), "age", "eff_H", "eff_F", "moy_H", "moy_F", "poids_H", "poids_F"
        )
        out = part if out is None else out.unionByName(part)
    return out


def write_population_inputs(x: Extracts, path: str) -> DataFrame:
    """One ';'-separated file per input (a folder per ``input_name``)."""
    table = population_table(x.prepared_members).orderBy("input_name", "age")
    table.write.mode("errorifexists").partitionBy("input_name").option("header", True).option("sep", ";").csv(path)
    spark = x.spark
    return spark.read.schema(table.schema).option("header", True).option("sep", ";").csv(path).select(*table.columns)


def population_inputs_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Initial-population table: the five headcount inputs laid out by age,
    one ';'-separated file per input."""
    out = new_run_dir(spark, "population_inputs", output_dir)
    return write_population_inputs(Extracts(spark, source_dir, year), f"{out}/population_inputs")


def age_sex_table(x: Extracts) -> DataFrame:
    """Work density per sex, child masculinity rate and prevalence per sex, by age."""
    prepared = x.prepared_members
    density = inputs.activity_density(prepared)
    ratio = inputs.child_sex_ratio(prepared)
    prevalence = inputs.ald_prevalence(x.members_ald, x.unmatched_ald)
    ages = (
        layout.age_axis(density)
        .unionByName(ratio.select(F.col("age").cast("double")))
        .unionByName(prevalence.select(F.col("age").cast("double")))
        .filter(F.col("age").isNotNull())
        .distinct()
    )
    d = layout.densify_by_sex(density, {"densite_travail": "densite_travail"}, ages)
    r = layout.densify_no_sex(ratio, ["taux_masc"], ages)
    p = layout.densify_by_sex(prevalence, {"taux_prevalence_ALD": "taux_prevalence_ALD"}, ages)
    # Every part is laid out on the same ages, so the joins pair rows one to one.
    return d.join(r, "age").join(p, "age")


def age_sex_table_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Join members with agreement flags and write the age-sex table."""
    out = new_run_dir(spark, "age_sex_table", output_dir)
    return _write_text(age_sex_table(Extracts(spark, source_dir, year)).orderBy("age"), f"{out}/age_sex_table")


def distribution_table(prepared: DataFrame) -> DataFrame:
    actives = inputs.base_distribution_actives(prepared).select(
        F.lit("actifs").alias("population"), F.col("r_assiette").alias("r"), "sexe", "share"
    )
    pensioners = inputs.base_distribution_pensioners(prepared).select(
        F.lit("pensionnes").alias("population"), F.col("r_pension").alias("r"), "sexe", "share"
    )
    return actives.unionByName(pensioners)


def write_distributions(x: Extracts, path: str) -> DataFrame:
    """One ';'-separated file per population (a folder per ``population``)."""
    table = distribution_table(x.prepared_members).orderBy("population", "sexe", "r")
    table.write.mode("errorifexists").partitionBy("population").option("header", True).option("sep", ";").csv(path)
    spark = x.spark
    return spark.read.schema(table.schema).option("header", True).option("sep", ";").csv(path).select(*table.columns)


def distribution_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Both base distributions around the cell mean, one file per population."""
    out = new_run_dir(spark, "distributions", output_dir)
    return write_distributions(Extracts(spark, source_dir, year), f"{out}/distributions")


def _cells_as_columns(df: DataFrame) -> DataFrame:
    """The 88-cell map as one column per cell, for text files."""
    return df.select(*[c for c in df.columns if c != "cells"], *[F.col("cells")[k].alias(k) for k in S.CELLS])


def frequency_tables(x: Extracts) -> DataFrame:
    """Non-pharmacy and pharmacy frequencies in one table (``matrix``)."""
    acts = consumption.frequency(x.act_matrix, x.claim_exposure).select(
        F.lit("actes").alias("matrix"), "code_acte", "prix_unitaire", "taux_remboursement",
        "part_amb", "montant_engage_moy", "qt_totale", "cells",
    )
    pharmacy = consumption.frequency(x.pharmacy_matrix, x.claim_exposure).select(
        F.lit("pharmacie").alias("matrix"), "code_acte",
        F.col("prix_unitaire_moy").alias("prix_unitaire"), "taux_remboursement",
        F.col("part_amb_moy").alias("part_amb"), F.col("prix_engage_moy").alias("montant_engage_moy"),
        "qt_totale", "cells",
    )
    return acts.unionByName(pharmacy)


def write_frequencies(x: Extracts, path: str) -> DataFrame:
    """Both frequency tables as parquet, and as one ';'-separated file each
    with one column per cell."""
    frozen = _write_parquet(frequency_tables(x), f"{path}/table")
    for name in ("actes", "pharmacie"):
        rows = frozen.filter(F.col("matrix") == name).drop("matrix")
        write_delimited(_cells_as_columns(rows).orderBy("code_acte", "prix_unitaire", "taux_remboursement"), f"{path}/{name}")
    return frozen


def write_drug_frequency(x: Extracts, path: str) -> DataFrame:
    frozen = _write_parquet(consumption.frequency(x.drug_matrix, x.drug_exposure), f"{path}/table")
    write_delimited(
        _cells_as_columns(frozen).orderBy("code_medic", "prix_unitaire_m", "taux_remboursement_m"), f"{path}/medicaments"
    )
    return frozen


def _unmatched_claims(x: Extracts) -> DataFrame:
    from carestats.operators import joins

    return joins.unmatched_claims(x.claims_cutoff, x.typed_members.select("id_beneficiaire"))


#: Matrix, price column and rate column behind each reconciliation.
RECONCILED = {
    "reconcile_consumption": ("act_matrix", "prix_unitaire", "taux_remboursement"),
    "reconcile_pharmacy": ("pharmacy_matrix", "prix_unitaire_moy", "taux_remboursement"),
    "reconcile_drug": ("drug_matrix", "prix_unitaire_m", "taux_remboursement_m"),
}


def _reconciliation(x: Extracts, name: str) -> DataFrame:
    matrix, price, rate = RECONCILED[name]
    return consumption.reconcile(getattr(x, matrix), price, rate)


def consumption_frequency_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Flagship job: extracts to the written non-pharmacy and pharmacy
    frequency tables, with the unmatched reports and reconciliations."""
    x = freeze_prepared(Extracts(spark, source_dir, year), new_run_dir(spark, "consumption_frequency", output_dir), ("claims_cutoff",))
    out = x.run_dir
    _write_text(x.unmatched_ald, f"{out}/unmatched_ald")
    _write_text(_unmatched_claims(x), f"{out}/unmatched_claims")
    for name in ("reconcile_consumption", "reconcile_pharmacy"):
        _write_text(_reconciliation(x, name), f"{out}/{name}")
    written = write_frequencies(x, f"{out}/frequencies")
    return written


def drug_frequency_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Extracts to the written drug frequency table and its reconciliation."""
    x = freeze_prepared(Extracts(spark, source_dir, year), new_run_dir(spark, "drug_frequency", output_dir), ("typed_drugs",))
    _write_text(_reconciliation(x, "reconcile_drug"), f"{x.run_dir}/reconcile_drug")
    written = write_drug_frequency(x, f"{x.run_dir}/drug_frequency")
    return written


def freeze_prepared(x: Extracts, run_dir: str, lines: tuple[str, ...] = ("claims_cutoff", "typed_drugs")) -> Extracts:
    """Write the prepared members and flags of ``x``, the wanted ``lines`` and their
    sums per cell under ``run_dir`` and make ``x`` read them back: every later output
    starts from these tables instead of recomputing the preparation."""
    x.run_dir = run_dir
    tables = {
        "prepared_members": lambda: _write_parquet(x.prepared_members, f"{run_dir}/prepared/members"),
        "ald_flag": lambda: _write_parquet(x.ald_flag, f"{run_dir}/prepared/ald_flag"),
        "claims_cutoff": lambda: _write_parquet(x.claims_cutoff, f"{run_dir}/prepared/claims_cutoff"),
        "typed_drugs": lambda: _write_parquet(x.typed_drugs, f"{run_dir}/prepared/drugs"),
    }
    for name, df in _run_all({k: v for k, v in tables.items() if k in ("prepared_members", "ald_flag", *lines)}).items():
        setattr(x, name, df)
    kinds = [kind for kind, name in (("claims", "claims_cutoff"), ("drugs", "typed_drugs")) if name in lines]
    _run_all({kind: lambda kind=kind: x.store_joined(kind, f"{run_dir}/prepared") for kind in kinds})
    return x


def _completed_runs(run_dir: str) -> str:
    return f"{run_dir.rsplit('/', 1)[0]}/completed_runs"


def current_run(spark: SparkSession, output_dir: str) -> str:
    """The folder of the newest complete ``actuarial_inputs_run`` under ``output_dir``."""
    runs = spark.read.parquet(_completed_runs(f"{output_dir.rstrip('/')}/actuarial_inputs/run"))
    return runs.agg(F.max_by("run_dir", "completed_at")).first()[0]


def actuarial_inputs_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = INVENTORY_YEAR
) -> DataFrame:
    """Compute and write every catalogued actuarial input for ``year``.

    Returns one row per output written: its name and its rows. A rerun
    replaces the outputs: it writes a new run folder, which becomes the one
    that ``current_run`` names once every output is complete. A failed run
    leaves the one before it current.
    """
    x = freeze_prepared(Extracts(spark, source_dir, year), new_run_dir(spark, "actuarial_inputs", output_dir))
    run = x.run_dir
    tasks = {
        "population_inputs_export": lambda: write_population_inputs(x, f"{run}/population_inputs_export"),
        "age_sex_table_export": lambda: _write_text(age_sex_table(x).orderBy("age"), f"{run}/age_sex_table_export"),
        "distribution_export": lambda: write_distributions(x, f"{run}/distribution_export"),
        "consumption_frequency_export": lambda: write_frequencies(x, f"{run}/consumption_frequency_export"),
        "drug_frequency_export": lambda: write_drug_frequency(x, f"{run}/drug_frequency_export"),
        "unmatched_ald": lambda: _write_text(x.unmatched_ald, f"{run}/unmatched_ald"),
        "unmatched_claims": lambda: _write_text(_unmatched_claims(x), f"{run}/unmatched_claims"),
        "late_claim_rates": lambda: _write_text(claim_ops.late_claim_rates(x.typed_claims, year), f"{run}/late_claim_rates"),
    }
    for name in RECONCILED:
        tasks[name] = lambda name=name: _write_text(_reconciliation(x, name), f"{run}/{name}")
    written = _run_all(tasks)
    done = spark.range(1).select(F.lit(run).alias("run_dir"), F.current_timestamp().alias("completed_at"))
    done.write.mode("append").parquet(_completed_runs(run))
    counts = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output_name"), "n_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def export_roundtrip(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the active headcount as ';'-separated text with a header and
    read it back with its own column types."""
    out = new_run_dir(spark, "export_roundtrip", output_dir)
    return _write_text(inputs.active_headcount(Extracts(spark, source_dir).prepared_members), f"{out}/active_headcount")
