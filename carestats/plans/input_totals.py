"""One job from the extracts, in any form that the library reads, to every actuarial input and its totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestats import INVENTORY_YEAR
from carestats.operators import consumption, inputs
from carestats.plans.graph import Extracts
from carestats.plans.jobs import _run_all, _write_parquet, freeze_prepared
from carestats.session import new_run_dir
from carestats.sources.positions import COLUMN_POSITIONS, read_text_extracts

#: Every input: how it is computed from the prepared extracts, and its key columns.
INPUTS: dict[str, tuple[Callable[[Extracts], DataFrame], tuple[str, ...]]] = {
    "active_headcount": (lambda x: inputs.active_headcount(x.prepared_members), ("age", "sexe")),
    "new_actives": (lambda x: inputs.new_actives(x.prepared_members), ("age", "sexe")),
    "retired_headcount": (lambda x: inputs.retired_headcount(x.prepared_members), ("age", "sexe")),
    "survivor_headcount": (lambda x: inputs.survivor_headcount(x.prepared_members), ("age", "sexe")),
    "dormant_headcount": (lambda x: inputs.dormant_headcount(x.prepared_members), ("age", "sexe")),
    "activity_density": (lambda x: inputs.activity_density(x.prepared_members), ("age", "sexe")),
    "child_sex_ratio": (lambda x: inputs.child_sex_ratio(x.prepared_members), ("age",)),
    "ald_prevalence": (lambda x: inputs.ald_prevalence(x.members_ald, x.unmatched_ald), ("age", "sexe")),
    "base_distribution_actives": (lambda x: inputs.base_distribution_actives(x.prepared_members), ("r_assiette", "sexe")),
    "base_distribution_pensioners": (
        lambda x: inputs.base_distribution_pensioners(x.prepared_members), ("r_pension", "sexe")),
    "consumption_frequency": (
        lambda x: consumption.frequency(x.act_matrix, x.claim_exposure), ("code_acte", "prix_unitaire", "taux_remboursement")),
    "pharmacy_frequency": (lambda x: consumption.frequency(x.pharmacy_matrix, x.claim_exposure), ("taux_remboursement",)),
    "drug_frequency": (
        lambda x: consumption.frequency(x.drug_matrix, x.drug_exposure), ("code_medic", "prix_unitaire_m", "taux_remboursement_m")),
}


def measure_totals(table: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows of an input and the total of each of its measures; a map of cells counts as one measure."""
    zero = F.lit(0.0)
    totals = {}
    for field in table.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            value = F.aggregate(F.map_values(value), zero, lambda total, v: total + F.coalesce(v.cast("double"), zero))
        elif field.name in keys or not isinstance(field.dataType, T.NumericType):
            continue
        totals[field.name] = F.coalesce(F.sum(value.cast("double")), zero)
    rows = F.count(F.lit(1))
    entries = [
        F.struct(F.lit(name).alias("output_name"), F.lit(m).alias("measure"), rows.alias("n_rows"), t.alias("total"))
        for m, t in totals.items()
    ]
    return table.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def write_inputs(x: Extracts, run_dir: str) -> DataFrame:
    """Compute and write every input of ``x`` under ``run_dir``; returns the totals of their measures."""
    freeze_prepared(x, run_dir)
    written = _run_all({
        name: lambda name=name, build=build: _write_parquet(build(x), f"{run_dir}/{name}") for name, (build, _) in INPUTS.items()
    })
    totals = None
    for name, table in written.items():
        part = measure_totals(table, name, INPUTS[name][1])
        totals = part if totals is None else totals.unionByName(part)
    return totals


def inputs_from_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every input from parquet extracts, which may lack optional columns."""
    return write_inputs(Extracts(spark, source_dir), new_run_dir(spark, "inputs", output_dir))


def inputs_from_text(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_dir: str | None = None,
    positions: Mapping[str, Mapping[str, int]] = COLUMN_POSITIONS,
    date_pattern: str | None = None,
    year: int = INVENTORY_YEAR,
) -> DataFrame:
    """Every input for ``year`` from delimited text extracts (``{extract name: path}``).

    Columns are found by position and dates by their pattern; both default to the source system's.
    """
    x = Extracts(spark, "", year, raw=read_text_extracts(spark, paths, positions, date_pattern))
    return write_inputs(x, new_run_dir(spark, "inputs_from_text", output_dir))
