"""General-purpose operators on small frames built here (made-up values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from carestats.operators import generic
from carestats.plans.counted import write_counted


def test_rename_and_cast(spark):
    raw = spark.createDataFrame(
        [("x", " 12 ", "1 234,5", " 3/7/2020", "2020-07-03"), ("y", "n/a", "-2.5", "31/31/2020", None)],
        "c0 string, c1 string, c2 string, c3 string, c4 string",
    )
    named = generic.rename_by_position(raw, {"id": 0, "months": 1, "base": 2, "born": 3, "other": 4})
    assert named.columns == ["id", "months", "base", "born", "other"]
    typed = generic.cast_to_schema(
        named,
        {"months": T.IntegerType(), "base": T.DoubleType(), "born": T.DateType(), "other": T.DateType()},
        {"born": ["M/d/yyyy", "MM/dd/yyyy"], "other": "yyyy-MM-dd"},
    )
    rows = {r.id: r for r in typed.collect()}
    assert rows["x"].months == 12 and rows["x"].base is None  # a space inside is not a number
    assert rows["x"].born == dt.date(2020, 3, 7) and rows["x"].other == dt.date(2020, 7, 3)
    assert rows["y"].months is None and rows["y"].base == -2.5 and rows["y"].born is None
    with pytest.raises(ValueError):
        generic.rename_by_position(raw, {"bad": 9})
    assert generic.keep_enabled(typed, ["born", "id"]).columns == ["born", "id"]
    with pytest.raises(ValueError, match="absent"):
        generic.keep_enabled(typed, ["absent"])


def test_recoded_values(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    recoded = generic.recode(rows, "k", {"a": "A"})
    assert sorted((r.k or "") for r in recoded.collect()) == ["", "A", "b", "b"]


def test_rows_without_usable_values_go_and_are_counted(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 0), (None, -1), ("c", None), (None, None)], "k string, q int")
    rules = generic.Cleaning(rows, ["k"], ["q"])
    kept, counts = write_counted(rows, str(tmp_path / "kept"), rules.counts(), lambda r: r.where(rules.keeps()))
    assert [tuple(r) for r in kept.collect()] == [("a", 1)]
    assert [tuple(r) for r in rules.report(counts).collect()] == [("k", 2, 0), ("q", 2, 2)]
    kept, counts = write_counted(rows.where("q > 5"), str(tmp_path / "none"), rules.counts(), lambda r: r.where(rules.keeps()))
    assert kept.count() == 0 and [tuple(r) for r in rules.report(counts).collect()] == [("k", 0, 0), ("q", 0, 0)]


def test_inputs_name_missing_columns(spark):
    from carestats.operators import inputs

    frame = spark.createDataFrame([(40.0, "M")], "age_corr double, sexe string")
    with pytest.raises(ValueError, match="adherent_actif"):
        inputs.active_headcount(frame)
    assert inputs.dormant_headcount(frame).count() == 1
