"""Headcounts by age and sex, kept up to date while member records arrive.

For every person the stream remembers the current record: the one extracted last, then the one
with the greatest ``id_envoi``. A newer one takes the person out of the old cell and puts them
into the new one; an older one changes nothing, whenever it arrives. These changes are appended
to a log by Spark's exactly-once file sink, and the headcounts are their sums. Records and what
is remembered of a person have a fixed size, so the state grows with the persons alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructType, TimestampType

from carestats import INVENTORY_YEAR
from carestats.operators.members import member_flags
from carestats.operators.typed import typed_member_log
from carestats.schema import MEMBERS_RAW
from carestats.session import new_run_dir

MEMBER_LOG_RAW = StructType().add("id_envoi", LongType()).add("date_extraction", TimestampType())
for _field in MEMBERS_RAW.fields:
    MEMBER_LOG_RAW.add(_field)

#: Populations and the flag that puts a member into each; everyone is in the last one.
POPULATIONS = {"actifs": "adherent_actif", "retraites": "adherent_retraite", "conjoints_survivants": "adherent_conjoint_survivant", "dormants": None}
#: Persons are dealt to so many buckets, each remembered and brought up to date as a whole: calling
#: Python for every single person would take far longer than the work itself.
BUCKETS = 4_096
#: What is remembered of a person.
REMEMBERED = ["id_beneficiaire", "sent", "id_envoi", "cell"]
CELL = "populations array<string>, age int, sexe string, base double"


def _replace_current(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest record of each person of a bucket; yield the cells that they leave and those that they enter."""
    latest = {person: record for person, *record in zip(*state.get, strict=True)} if state.exists else {}
    before = {}
    for part in parts:
        for person, *record in zip(*[part[c].tolist() for c in REMEMBERED], strict=True):
            known = latest.get(person)
            if known is None or record > known:
                before.setdefault(person, known)
                latest[person] = record
    if before:
        state.update(tuple(map(list, zip(*[(person, *record) for person, record in latest.items()], strict=True))))
        moved = [(old, latest[person]) for person, old in before.items() if old is None or old[-1] != latest[person][-1]]
        left = [(old[-1], -1) for old, _ in moved if old is not None]
        yield pd.DataFrame([*left, *[(new[-1], 1) for _, new in moved]], columns=["cell", "change"])


def start_headcounts(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str, year: int = INVENTORY_YEAR, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the parquet files of member records arriving under ``source_path``.

    ``available_now`` takes what is there and stops; otherwise the query keeps running.
    """
    records = member_flags(typed_member_log(spark.readStream.schema(MEMBER_LOG_RAW).parquet(source_path)), year)
    own = [F.when(F.lit(True) if flag is None else F.col(flag) == 1, name) for name, flag in POPULATIONS.items()]
    cell = F.to_json(F.struct(F.array_compact(F.array(*own)).alias("populations"), "age", "sexe", F.col("assiette_cotisation").alias("base")))
    changes = (
        records.select("id_beneficiaire", F.unix_micros("date_extraction").alias("sent"), "id_envoi", cell.alias("cell"))
        .withColumn("bucket", F.pmod(F.xxhash64("id_beneficiaire"), F.lit(BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _replace_current, "cell string, change long",
            "id_beneficiaire array<string>, sent array<long>, id_envoi array<long>, cell array<string>", "append", GroupStateTimeout.NoTimeout,
        )
    )
    writer = (
        changes.select(F.from_json("cell", CELL).alias("cell"), "change").select("cell.*", "change")
        .writeStream.format("parquet").option("path", log_path).option("checkpointLocation", checkpoint_path).outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_headcounts(spark: SparkSession, log_path: str) -> DataFrame:
    """Persons and their mean contribution base per population, age and sex, as of the last batch.

    Bases are summed as decimals, so that one that left leaves nothing behind.
    """
    changes = spark.read.schema(f"{CELL}, change long").parquet(log_path)
    base = F.col("base").cast("decimal(28,8)")
    return (
        changes.select(F.explode("populations").alias("population"), "age", "sexe", "change", base.alias("base"))
        .groupBy("population", "age", "sexe").agg(
            F.sum("change").alias("effectif"), F.sum(F.when(F.col("base").isNotNull(), F.col("change"))).alias("n_bases"),
            F.sum(F.when(F.col("change") > 0, F.col("base")).otherwise(-F.col("base"))).alias("total"),
        )
        .where("effectif > 0")
        .select("population", "age", "sexe", "effectif", F.when(F.col("n_bases") > 0, F.col("total").cast("double") / F.col("n_bases")).alias("assiette_moyenne"))
    )


def live_headcounts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stream over the member records of ``source_dir`` and return the headcounts after them."""
    run = new_run_dir(spark, "live_headcounts", output_dir)
    start_headcounts(spark, f"{source_dir.rstrip('/')}/envois_affilies.parque[t]", f"{run}/changes", f"{run}/checkpoint").awaitTermination()
    return current_headcounts(spark, f"{run}/changes")
