"""Joins of members, agreement flags, claims and drug deliveries, with the
reports of rows the member extract does not know.

Ids are compared exactly as stored. Joins are plain equi-joins: adaptive
execution picks broadcast or sort-merge from measured sizes and splits a
partition made hot by a very active person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_KEY = "id_beneficiaire"
ALD_KEY = "id_beneficiaire_ald"


def join_members_flags(members: DataFrame, flags: DataFrame, how: str = "left") -> DataFrame:
    """Join prepared members and agreement flags keeping both keys
    (``how`` = left, right or full). Null flags are left as they are.

    Copies of one person may hold a large share of the member rows. Adaptive
    execution splits such a hot key on the member side of an inner or left
    join, but not in a full or right join, so those are written as an
    inner or left join plus the flags no member matches (an anti-join
    against the distinct member ids, which collapse copies map-side).
    """
    if how not in ("left", "right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    on = members[MEMBER_KEY] == flags[ALD_KEY]
    if how == "left":
        return members.join(flags, on, "left")
    matched = members.join(flags, on, "inner" if how == "right" else "left")
    known = members.select(F.col(MEMBER_KEY).alias("__known")).distinct()
    unmatched = flags.join(known, flags[ALD_KEY] == known["__known"], "left_anti")
    for field in members.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched.select(*matched.columns))


def members_ald(members: DataFrame, flags: DataFrame) -> DataFrame:
    """Every prepared member row with its ``is_ALD`` flag, 0 without agreement."""
    return (
        join_members_flags(members, flags, "left")
        .drop(ALD_KEY)
        .withColumn("is_ALD", F.coalesce(F.col("is_ALD"), F.lit(0)))
    )


def unmatched_ald(members: DataFrame, flags: DataFrame) -> DataFrame:
    """One row: persons with an agreement missing from the member extract.

    n_right = persons with an agreement; n_unmatched = those no member row
    matches; share = n_unmatched / n_right. Member ids are made distinct
    first so duplicated members are not counted twice.
    """
    known = members.select(F.col(MEMBER_KEY).alias("__known")).distinct()
    joined = flags.join(known, flags[ALD_KEY] == known["__known"], "left")
    return joined.agg(
        F.count_if(F.col("__known").isNull()).alias("n_unmatched"),
        F.count(F.lit(1)).alias("n_right"),
    ).withColumn("share", F.try_divide(F.col("n_unmatched"), F.col("n_right")))


def unmatched_claims(
    claims: DataFrame, members: DataFrame, person_col: str = "id_beneficiaire_c"
) -> DataFrame:
    """One row: claim lines (and their persons) unknown to the member extract.

    n_rows = lines matching no member; n_ids = their distinct persons;
    n_member_rows = member rows; share = n_ids / n_member_rows.
    """
    known = members.select(F.col(MEMBER_KEY).alias("__known")).distinct()
    unknown = claims.join(known, claims[person_col] == known["__known"], "left_anti")
    stats = unknown.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(person_col)).alias("n_ids"),
    )
    n_members = members.agg(F.count(F.lit(1)).alias("n_member_rows"))
    return stats.crossJoin(n_members).withColumn(
        "share", F.try_divide(F.col("n_ids").cast("double"), F.col("n_member_rows"))
    )


MEMBER_CELL_COLUMNS = ["sexe", "age_corr", "age_q", "is_ALD"]


def attach_members(
    lines: DataFrame, members_with_flags: DataFrame, person_col: str
) -> DataFrame:
    """Left-join claim or delivery lines to members with their flag.

    A person present twice in the member extract doubles their lines; a line
    with no member keeps null member columns.
    """
    m = members_with_flags.select(F.col(MEMBER_KEY).alias("__person"), *MEMBER_CELL_COLUMNS)
    return lines.join(m, lines[person_col] == m["__person"], "left").drop("__person")
