"""Tables that streams keep up to date, across stops and restarts."""

from __future__ import annotations

import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from carestats.operators.claims import current_lines
from carestats.operators.history import records_at
from carestats.operators.members import member_flags
from carestats.operators.typed import typed_member_log
from carestats.plans import catalog
from carestats.streaming import live_headcounts
from tests.compare import diff


@pytest.fixture
def arriving(data_root, tmp_path):
    """A function that puts the next part of an odd table, rows in random order, into the returned folder."""
    incoming = tmp_path / "incoming"
    incoming.mkdir()

    def parts(name: str, count: int):
        table = pq.read_table(f"{data_root}/odd/{name}.parquet")
        order = list(range(len(table)))
        random.Random(5).shuffle(order)
        for i in range(count):
            pq.write_table(table.take(order[i::count]), incoming / f"part{i}.parquet")
            yield str(incoming)

    return parts


def latest_settlement(rows) -> dict[int, object]:
    latest = {}
    for row in rows:
        settled = row.date_liquidation
        if row.id_prestation not in latest or settled is not None and (latest[row.id_prestation] is None or settled > latest[row.id_prestation]):
            latest[row.id_prestation] = settled
    return latest


def test_headcounts_follow_the_latest_record_of_each_person(spark, data_root, arriving, tmp_path):
    log, progress = str(tmp_path / "log"), str(tmp_path / "progress")
    for folder in arriving("envois_affilies", 3):
        live_headcounts.start_headcounts(spark, folder, log, progress).awaitTermination()
    live_headcounts.start_headcounts(spark, folder, log, progress).awaitTermination()

    latest = {}
    records = member_flags(typed_member_log(spark.read.parquet(f"{data_root}/odd/envois_affilies.parquet"))).collect()
    for row in records:
        if row.id_beneficiaire not in latest or (row.date_extraction, row.id_envoi) > latest[row.id_beneficiaire][:2]:
            latest[row.id_beneficiaire] = (row.date_extraction, row.id_envoi, row)
    cells = {}
    for *_, row in latest.values():
        for population, flag in live_headcounts.POPULATIONS.items():
            if flag is None or row[flag] == 1:
                cells.setdefault((population, row.age, row.sexe), []).append(row.assiette_cotisation)
    want = []
    for cell, bases in cells.items():
        known = [b for b in bases if b is not None]
        want.append((*cell, len(bases), sum(known) / len(known) if known else None))
    assert len(records) > len(latest) > 0
    assert diff(live_headcounts.current_headcounts(spark, log).collect(), want) == []


class Remembered:
    """State of one bucket, as the stream keeps it."""

    def __init__(self):
        self.exists, self.get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_bucket_keeps_the_latest_record_of_each_of_its_persons():
    def changes(*records):
        parts = [pd.DataFrame([record], columns=live_headcounts.REMEMBERED) for record in records]
        return sorted(tuple(row) for out in live_headcounts._replace_current((1,), iter(parts), state) for row in out.values.tolist())

    state = Remembered()
    assert changes(("A", 2, 1, "x"), ("B", 1, 1, "y"), ("A", 1, 9, "z")) == [("x", 1), ("y", 1)]
    assert changes(("A", 1, 1, "y"), ("B", 1, 2, "x"), ("B", 1, 3, "z")) == [("y", -1), ("z", 1)]
    assert changes(("A", 1, 1, "y")) == []
    assert list(zip(*state.get, strict=True)) == [("A", 2, 1, "x"), ("B", 1, 3, "z")]


def test_versions_of_a_line_meet_before_they_are_sorted(spark, data_root):
    lines = current_lines(catalog.typed_claims(spark, f"{data_root}/odd"))
    below = lines._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert not any(sorts in below for sorts in ("Aggregate", "Sort", "Exchange"))


def test_records_of_a_person_meet_before_they_are_sorted(spark, data_root):
    log = typed_member_log(spark.read.parquet(f"{data_root}/odd/envois_affilies.parquet"))
    plan = records_at(log, {"record": "2024-01-01"})._jdf.queryExecution().executedPlan().toString()
    assert not any(sorts in plan.split("Exchange", 1)[1] for sorts in ("Aggregate", "Sort", "Exchange"))
