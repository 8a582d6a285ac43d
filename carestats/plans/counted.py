"""Figures about rows, taken while a table made of them is written: the rows are read once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation


def write_counted(
    rows: DataFrame, path: str, figures: dict[str, Column], table: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> tuple[DataFrame, DataFrame]:
    """Write ``table(rows)`` as parquet; returns it read back, and one row of ``figures``.

    ``figures`` are aggregates over all ``rows``, whichever of them the table keeps. If ``table``
    also joins or aggregates, rows read again after a lost executor may count twice: means are
    safe then, counts are not.
    """
    spark, observed = rows.sparkSession, Observation()
    wanted = [figure.alias(name) for name, figure in figures.items()]
    table(rows.observe(observed, *wanted)).write.mode("errorifexists").parquet(path)
    found = observed.get
    one_row = spark.createDataFrame([tuple(found[name] for name in figures)], rows.agg(*wanted).schema)
    return spark.read.parquet(path), one_row
