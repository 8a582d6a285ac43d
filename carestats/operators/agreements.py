"""Chronic-illness (ALD/ALC) agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR


def ald_flag(agreements: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """One row per person with an agreement: ``is_ALD`` = 1 when one of the
    person's agreements covers ``year`` (start year <= year <= end year).

    An agreement with a missing start or end does not count, so an open-ended
    agreement is not valid. Repeated rows change nothing.
    """
    valid = (F.year("date_debut_accord_ald") <= year) & (F.year("date_fin_accord_ald") >= year)
    return agreements.groupBy("id_beneficiaire_ald").agg(
        F.max(F.when(valid, 1).otherwise(0)).alias("is_ALD")
    )
