"""Plan properties that matter for large extracts: filters reaching the
parquet reader, column pruning, no Python in the hot path."""

from __future__ import annotations

from carestats.operators import claims, typed
from carestats.plans import catalog
from carestats.sources.extracts import read_claims


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_cutoff_prefilter_keeps_exactly_the_cutoff_rows(spark, data_root):
    for folder in ("odd", "sf0.01"):
        source = f"{data_root}/{folder}"
        raw = read_claims(spark, source)
        exact = claims.claims_cutoff(typed.typed_claims(raw), 2023)
        fast = catalog.claims_cutoff(spark, source)
        assert fast.count() == exact.count()
        assert fast.exceptAll(exact).count() == 0 and exact.exceptAll(fast).count() == 0


def test_cutoff_filters_reach_the_parquet_reader(spark, sf001):
    plan = _plan(catalog.claims_cutoff(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_debut_soin)" in plan
    assert "LessThan(date_debut_soin,2024)" in plan


def test_members_are_not_shuffled_to_repair_ages(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # every table counts as large
    try:
        plan = _plan(catalog.prepared_members(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan parquet") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
