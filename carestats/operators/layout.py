"""Age tables: one row per age 0..110 (plus any other age present), with a
column per measure and sex, zeros where an (age, sex) has no row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestats.schema import MAX_AGE

# Output suffix of each sex code.
SEX_SUFFIX = {"M": "H", "F": "F"}


def age_axis(df: DataFrame) -> DataFrame:
    """Ages 0..110 as doubles, plus every other age value of ``df``."""
    fixed = df.sparkSession.range(0, MAX_AGE + 1).select(F.col("id").cast("double").alias("age"))
    present = df.select(F.col("age").cast("double").alias("age")).filter(F.col("age").isNotNull())
    return fixed.unionByName(present).distinct()


def _zero_when_absent(marker: str, column: str):
    return F.when(F.col(marker).isNull(), F.lit(0.0)).otherwise(F.col(column).cast("double")).alias(column)


def densify_by_sex(df: DataFrame, measures: dict[str, str], axis: DataFrame | None = None) -> DataFrame:
    """Pivot ``df`` (age, sexe, measures...) to one row per age.

    ``measures`` maps a source column to an output prefix: ``{prefix}_H``
    holds the value for sexe M, ``{prefix}_F`` for F, in that order per
    measure. A missing (age, sexe) gives 0; a null value of an existing row
    stays null. ``axis`` (a column ``age``) replaces the default ages.
    """
    aggs = []
    names = []
    for source, prefix in measures.items():
        for sexe, suffix in SEX_SUFFIX.items():
            is_sex = F.col("sexe") == sexe
            present = F.max(F.when(is_sex, F.lit(1)))
            value = F.max(F.when(is_sex, F.col(source)))
            name = f"{prefix}_{suffix}"
            aggs.append(F.when(present.isNull(), F.lit(0.0)).otherwise(value.cast("double")).alias(name))
            names.append(name)
    wide = (
        df.groupBy(F.col("age").cast("double").alias("age"))
        .agg(*aggs)
        .withColumn("__row", F.lit(1))
    )
    out = (age_axis(df) if axis is None else axis).join(wide, "age", "left")
    return out.select("age", *[_zero_when_absent("__row", n) for n in names])


def densify_no_sex(df: DataFrame, measures: list[str], axis: DataFrame | None = None) -> DataFrame:
    """One row per age for a table keyed by age only; 0 for a missing age."""
    marked = df.select(F.col("age").cast("double").alias("age"), *measures).withColumn("__row", F.lit(1))
    out = (age_axis(df) if axis is None else axis).join(marked, "age", "left")
    return out.select("age", *[_zero_when_absent("__row", m) for m in measures])
