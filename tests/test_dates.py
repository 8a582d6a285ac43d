"""Dates of fixed width are cast, not parsed by a pattern, and give the same days."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from carestats.functions.parsing import parse_date, pattern_shape, rewrite_date
from carestats.operators.claims import claims_cutoff
from carestats.operators.typed import typed_claims
from carestats.schema import CLAIMS_RAW


def plan(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("pattern, texts", [
    ("yyyyMMdd", ["20240229", " 20240229 ", "20230229", "20241301", "2024022", "20240229\n", "", None]),
    ("dd.MM.yyyy", ["29.02.2024", " 29.02.2024 ", "29.02.2023", "01.13.2024", "9.2.2024", "29.02.2024\n", "", None]),
])
def test_dates_of_fixed_width_are_cast(spark, pattern, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", parse_date(F.col("t"), pattern, pattern_shape(pattern)), rewrite_date(F.col("t"), pattern, "yyyy/MM/dd"))
    assert "timestamp" not in plan(got)
    day = (date(2024, 2, 29), "2024/02/29")
    assert [r[1:] for r in sorted(got.collect())] == [day, day] + [(None, None)] * 6


def test_dates_with_short_days_and_months_are_rewritten(spark):
    rows = spark.createDataFrame([("2/9/2024",), ("12/31/2024",), ("2/30/2024",)], "t string")
    got = rows.select(rewrite_date(F.col("t"), "M/d/yyyy", "dd.MM.yyyy")).collect()
    assert [r[0] for r in got] == ["09.02.2024", "31.12.2024", None]


def test_the_cut_off_names_each_date_once(spark):
    kept = plan(claims_cutoff(typed_claims(spark.createDataFrame([], CLAIMS_RAW)), 2023).select("code_acte"))
    assert kept.count("<= 2023") == 3 and kept.count("year(") == 3
