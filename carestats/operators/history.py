"""Members over time, from the log of the records that were sent for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats.operators.members import is_holder

ABSENT, LEFT = "Absent", "Sorti"


def records_at(log: DataFrame, days: dict[str, str]) -> DataFrame:
    """Each person's record at the start of each day: one struct column per entry of ``days``.

    It is the one extracted last before that day, then the one with the greatest ``id_envoi``;
    null when there is none. Persons without any record before the last day are left out. The
    log is read once for all days, and in any order. A person's records are brought together before
    they are compared, so that no task sorts a whole input file.
    """
    record = F.struct(*[c for c in log.columns if c != "id_beneficiaire"])
    sent = F.struct("date_extraction", "id_envoi")
    before = {name: F.col("date_extraction") < F.lit(day).cast("date") for name, day in days.items()}
    return (
        log.where(F.col("date_extraction") < F.lit(max(days.values())).cast("date"))
        .repartition("id_beneficiaire").groupBy("id_beneficiaire")
        .agg(*[F.max_by(record, F.when(seen, sent)).alias(name) for name, seen in before.items()])
    )


def age_band(birth: Column, year: int) -> Column:
    """Five-year band of the age completed in ``year``: 1 for 0 to 4 years."""
    return F.floor((F.lit(year) - F.year(birth)) / 5) + 1


def status(record: str, day: str) -> Column:
    """Absent without a record, left once the rights have ended, else the kind of member."""
    field = lambda name: F.col(f"{record}.{name}")
    kind = F.when(is_holder(field("type_beneficiaire")), field("type_adherent")).otherwise(field("type_beneficiaire"))
    ended = field("date_fermeture_droits") < F.lit(day).cast("date")
    return F.when(F.col(record).isNull(), ABSENT).when(ended, LEFT).otherwise(kind)


def insured_at(log: DataFrame, days: list[str]) -> DataFrame:
    """One row with the number of persons insured at the start of each day: ``n0``, ``n1``, ..."""
    records = records_at(log, {f"r{i}": day for i, day in enumerate(days)})
    insured = [~F.coalesce(status(f"r{i}", day), F.lit("")).isin(ABSENT, LEFT) for i, day in enumerate(days)]
    return records.agg(*[F.count_if(own).alias(f"n{i}") for i, own in enumerate(insured)])


def member_movements(log: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Persons by status at the start and at the end of ``year``, sex and age band.

    ``taux`` is their share of the persons with the same first status, sex and age band.
    """
    days = {"debut": f"{year}-01-01", "fin": f"{year + 1}-01-01"}
    moves = records_at(log, days).groupBy(
        *[status(name, day).alias(f"statut_{name}") for name, day in days.items()],
        F.col("fin.sexe").alias("sexe"),
        age_band(F.col("fin.dnaissance"), year).alias("age_q"),
    ).agg(F.count(F.lit(1)).alias("n"))
    start = Window.partitionBy("statut_debut", "sexe", "age_q")
    return moves.withColumn("taux", F.col("n") / F.sum("n").over(start))
