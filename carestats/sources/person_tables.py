"""Members and lines stored by person, so that any number of studies join them without a shuffle.

All tables have the same buckets over person and part. A person has one part, unless very many
lines are theirs: these are dealt to several parts, and the person's member rows are stored with
each of them. So no bucket grows with one person, and every line still meets each member row once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PERSON, PART = "id_personne", "part_personne"
#: What stored tables are joined and grouped by.
KEYS = [PERSON, PART]
#: Lines that a part of a person has at most, and a bucket about.
PART_LINES = 1_000_000


def write_by_person(
    members: DataFrame, lines: Mapping[str, tuple[DataFrame, str]], path: str, part_lines: int = PART_LINES
) -> dict[str, DataFrame]:
    """Store ``members`` (by ``id_beneficiaire``) and ``lines`` under the new folder ``path``.

    ``lines`` gives each table of lines with the name of its person column. All rows are stored,
    those without a person included; these are spread over the buckets, as they match nothing.
    Returns the stored tables by name, as ``read_by_person`` does.
    """
    spark = members.sparkSession
    counts = None
    for rows, person in lines.values():
        own = rows.groupBy(F.col(person).alias(PERSON)).agg(F.count("*").alias("lines"))
        counts = own if counts is None else counts.unionByName(own)
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    total = counts.agg(F.sum("lines")).first()[0] or 0
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(most, max(spark.sparkContext.defaultParallelism, -(-total // part_lines)))
    # Fewer persons than one for every ``part_lines`` lines.
    active = counts.where((F.col("lines") > part_lines) & F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.ceil(F.max("lines") / part_lines).cast("int").alias("parts")
    )
    active.write.parquet(f"{path}/active")
    active = spark.read.parquet(f"{path}/active")

    def with_parts(rows: DataFrame, person: str) -> DataFrame:
        return rows.withColumn(PERSON, F.col(person)).join(active, PERSON, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    stored = {"members": with_parts(members, "id_beneficiaire").withColumn(PART, F.explode(F.expr("sequence(0, parts - 1)")))}
    for name, (rows, person) in lines.items():
        parts = F.when(F.col(PERSON).isNull(), buckets).otherwise(F.col("parts"))
        stored[name] = with_parts(rows, person).withColumn(PART, F.pmod(F.hash(*rows.columns), parts))
    layout = []
    for name, rows in stored.items():
        rows = rows.drop("parts")
        rows.repartition(buckets, *KEYS).write.insertInto(_table(spark, f"{path}/{name}", rows.schema, buckets))
        layout.append((name, buckets, rows.schema.json()))
    spark.createDataFrame(layout, "name string, buckets int, columns string").coalesce(1).write.parquet(f"{path}/layout")
    return read_by_person(spark, path)


def read_by_person(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that ``write_by_person`` stored under ``path``, in this session or an earlier one."""
    layout = spark.read.parquet(f"{path}/layout").collect()
    return {
        name: spark.table(_table(spark, f"{path}/{name}", StructType.fromJson(json.loads(columns)), buckets)) for name, buckets, columns in layout
    }


def _table(spark: SparkSession, location: str, schema: StructType, buckets: int) -> str:
    """The name under which the session's catalog knows the files at ``location`` and their buckets."""
    name = f"by_person_{hashlib.md5(location.encode()).hexdigest()}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    keys, place = ", ".join(KEYS), location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name
