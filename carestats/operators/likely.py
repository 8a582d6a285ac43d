"""Member ids a single typing error away from ids that no member carries.

Two ids of equal length differ in one character if they agree once the character at one and the
same place is left out; two whose lengths differ by one do if the shorter one is the longer one
without some character. So each id is filed under itself and under what remains of it without each
of its characters. Equal keys give the candidates, and the places left out tell which are neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(ids: DataFrame, name: str) -> DataFrame:
    """Each id as it is (place 0) and without its first, second, ... character (code point), as (place, rest)."""
    text = F.col(name)
    n = F.length(text)
    rest = F.concat(F.substring(text, F.lit(1), F.col("place") - 1), F.substring(text, F.col("place") + 1, n))
    keys = ids.select(name, F.explode(F.sequence(F.lit(0), n)).alias("place"))
    return keys.select(name, "place", F.when(F.col("place") == 0, text).otherwise(rest).alias("rest"))


def one_error_away(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``id_inconnu`` (of ``unknown``) and ``id_membre`` (of ``known``) one edit apart.

    An edit inserts, removes or replaces a character; blanks and case count. Both frames hold
    distinct ids, and none is in both.
    """
    # Each id has a key more than characters, so either side is far larger than Spark takes it for: no broadcast.
    left = _keys(unknown, "id_inconnu").hint("merge")
    right = _keys(known, "id_membre").withColumnRenamed("place", "place_membre").hint("merge")
    # Equal rests are an edit apart if the same place was left out of both ids, or none out of one of them.
    one_edit = "place = place_membre OR place = 0 OR place_membre = 0"
    return left.join(right, "rest").where(one_edit).select("id_inconnu", "id_membre").distinct()


def likely_members(carried: DataFrame, members: DataFrame) -> DataFrame:
    """Each id of ``carried`` (id_inconnu, one row per line) without a member, with its candidates.

    ``id_propose`` is the only candidate; null if there are none or several.
    """
    known = members.select(F.col("id_beneficiaire").alias("id_membre")).distinct()
    counts = carried.groupBy("id_inconnu").agg(F.count("*").alias("n_lignes"))
    unknown = counts.join(known.hint("merge"), counts["id_inconnu"] == known["id_membre"], "left_anti")
    found = one_error_away(unknown.select("id_inconnu"), known).groupBy("id_inconnu").agg(
        F.count("*").alias("n_candidats"), F.min("id_membre").alias("first")
    )
    n = F.coalesce("n_candidats", F.lit(0))
    return unknown.join(found.hint("merge"), "id_inconnu", "left").select("id_inconnu", "n_lignes", n.cast("long").alias("n_candidats"), F.when(n == 1, F.col("first")).alias("id_propose"))
