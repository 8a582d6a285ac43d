"""Read the four raw extracts of an insurer from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructType

from carestats.schema import RAW_SCHEMAS, REQUIRED_COLUMNS


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw extract ``name`` (affilies, accords_ald, prestations, delivrances).

    The frame has the known columns that the files hold (one footer is read to
    see which): an absent column stays absent and is not a column of nulls.
    ``ValueError`` names the required columns that are absent.
    """
    path = extract_path(source_dir, name)
    held = set(spark.read.parquet(path).columns)
    absent = [c for c in REQUIRED_COLUMNS[name] if c not in held]
    if absent:
        raise ValueError(f"{name} lacks the required column(s) {', '.join(absent)}")
    known = StructType([f for f in RAW_SCHEMAS[name].fields if f.name in held])
    return spark.read.schema(known).parquet(path)


def read_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "affilies")


def read_member_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member records as sent over time: ``id_envoi``, ``date_extraction`` and the member columns."""
    return spark.read.parquet(extract_path(source_dir, "envois_affilies"))


def read_agreements(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "accords_ald")


def read_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "prestations")


def read_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "delivrances")
