"""Running profile of the member files received, kept as sketches that can be merged.

Each delivery leaves one small row: counts, a sketch of the persons in it and a sketch of the
contribution bases. The profile after a delivery merges the rows up to it, so earlier records are
never read again, and records of an old delivery that arrive late just add a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sizes of the sketches: persons are off by less than 1 % as a rule, quantile shares by less than half a point.
PERSON_BITS, BASE_ITEMS = 14, 1_000
QUANTILES = {"assiette_p05": 0.05, "assiette_p50": 0.5, "assiette_p95": 0.95}


def summarise(records: DataFrame) -> DataFrame:
    """One row per ``date_extraction`` of typed member records: counts and sketches."""
    base = F.when(F.col("assiette_cotisation") > 0, F.col("assiette_cotisation"))
    return records.groupBy("date_extraction").agg(
        F.count("*").alias("n_envois"), F.count_if(F.col("sexe").isNull()).alias("n_sexe_manquant"), F.count(base).alias("n_assiettes"),
        F.hll_sketch_agg("id_beneficiaire", PERSON_BITS).alias("persons"), F.kll_sketch_agg_double(base, BASE_ITEMS).alias("bases"),
    )


def add_deliveries(records: DataFrame, profile_path: str) -> None:
    """Add the summaries of newly received ``records`` to those under ``profile_path``."""
    summarise(records).write.mode("append").parquet(profile_path)


def running_profile(spark: SparkSession, profile_path: str) -> DataFrame:
    """The profile after each delivery, from the summaries under ``profile_path``.

    One row per delivery, describing all records up to and including it. The summaries are as few
    as the files received, so one task may put them in order.
    """
    so_far = Window.orderBy("date_extraction").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["n_envois", "n_sexe_manquant", "n_assiettes"]
    deliveries = spark.read.parquet(profile_path).groupBy("date_extraction").agg(
        *[F.sum(c).alias(c) for c in counts], F.hll_union_agg("persons").alias("persons"), F.kll_merge_agg_double("bases").alias("bases")
    )
    merged = deliveries.select(
        "date_extraction", *[F.sum(c).over(so_far).alias(c) for c in counts],
        F.hll_union_agg("persons").over(so_far).alias("persons"), F.kll_merge_agg_double("bases").over(so_far).alias("bases"),
    )
    quantiles = [F.when(F.col("n_assiettes") > 0, F.kll_sketch_get_quantile_double("bases", F.lit(p))).alias(name) for name, p in QUANTILES.items()]
    return merged.select(
        F.col("date_extraction").cast("timestamp").alias("date_extraction"), "n_envois", F.hll_sketch_estimate("persons").alias("n_personnes"), "n_sexe_manquant", "n_assiettes", *quantiles
    )
