"""Illness calendars, episodes, likely members, smoothing and delivery profiles on hand-built rows."""

from __future__ import annotations

import datetime
import random

import numpy as np

from carestats import schema as S
from carestats.operators import deliveries, likely, smoothing
from carestats.operators.typed import typed_member_log
from carestats.plans import catalog, studies
from tests.compare import diff

DAY = datetime.date
CLAIMS = "id_beneficiaire_c string, date_debut_soin date, type_acte string, montant_rembourse double"
AGREEMENTS = "id_beneficiaire_ald string, code_ald_alc string, date_debut_accord_ald date, date_fin_accord_ald date"


def broadcasts(table):
    """Whether Spark plans to send one side of a join whole to every machine."""
    return "BroadcastHashJoin" in table._jdf.queryExecution().executedPlan().toString()


def test_lines_are_shuffled_once_for_both_illness_flags(spark, sf001):
    plan = studies.claims_ald_at_care(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id_beneficiaire_c") == 1
    assert plan.count("Exchange hashpartitioning(") == 3  # the lines, the agreements and the yearly flags


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_ids_one_error_away_against_all_pairs(spark):
    rng = random.Random(2)
    ids = {"".join(rng.choices("ab é😀", k=rng.randrange(6))) for _ in range(500)}
    known = set(rng.sample(sorted(ids), 150))
    carried = [i for i in sorted(ids) for _ in range(1 + len(i))]
    members = spark.createDataFrame([(i,) for i in [*known, *known]], "id_beneficiaire string")
    got = likely.likely_members(spark.createDataFrame([(i,) for i in carried], "id_inconnu string"), members).collect()
    want = []
    for unknown in ids - known:
        near = [k for k in known if one_edit(unknown, k)]
        want.append((unknown, 1 + len(unknown), len(near), near[0] if len(near) == 1 else None))
    assert diff(got, want) == [] and any(w[3] for w in want)


def test_an_id_has_one_key_more_than_characters(spark):
    ids = spark.createDataFrame([("aab",), ("é😀",), ("",), (None,)], "id string")
    keys = sorted((r.id, r.place, r.rest) for r in likely._keys(ids, "id").collect())
    assert keys == [("", 0, ""), ("aab", 0, "aab"), ("aab", 1, "ab"), ("aab", 2, "ab"), ("aab", 3, "aa"), ("é😀", 0, "é😀"), ("é😀", 1, "😀"), ("é😀", 2, "é")]


def test_exchanged_characters_and_missing_ids_are_no_single_error(spark):
    # AB12 and AB21 leave AB1 and AB2 alike, but from different places.
    members = spark.createDataFrame([("AB21",), ("AB21",), (None,), ("B",)], "id_beneficiaire string")
    carried = spark.createDataFrame([("AB12",), ("",), ("",), ("AB2",)], "id_inconnu string")
    got = likely.likely_members(carried, members).collect()
    assert diff(got, [("AB12", 1, 0, None), ("", 2, 1, "B"), ("AB2", 1, 1, "AB21")]) == []


def test_keys_of_few_ids_are_not_broadcast(spark):
    carried = spark.createDataFrame([("AB1",)], "id_inconnu string")
    found = likely.likely_members(carried, spark.createDataFrame([("AB2",)], "id_beneficiaire string"))
    assert found.first().id_propose == "AB2"
    assert not broadcasts(found)


def test_smoothed_series_keep_their_total_and_stay_in_range(spark):
    rng = np.random.default_rng(3)
    exposure = rng.integers(0, 50, 88) * (rng.random(88) < 0.7)
    exposure[66:] = 0
    values = np.where(exposure > 0, rng.random((3, 88)) * 100, 0)
    row = spark.createDataFrame([tuple(map(int, exposure))], ", ".join(f"__e{i} long" for i in range(88)))
    table = spark.createDataFrame([(i, dict(zip(S.CELLS, map(float, v), strict=True)), "kept") for i, v in enumerate(values)], "code int, cells map<string,double>, other string")
    got = {r.code: r for r in smoothing.smooth_over_age(table, row).collect()}
    for i, own in enumerate(values):
        smooth = np.array([got[i].cells[c] for c in S.CELLS]).reshape(4, 22)
        for u, z, w in zip(own.reshape(4, 22), smooth, exposure.reshape(4, 22), strict=True):
            if not w.any():
                assert not z.any()
                continue
            # At the least sum, its slope is zero for every band.
            steps = np.diff(z)
            slope = w * (z - u) + w.mean() * (np.append(0, steps) - np.append(steps, 0))
            assert np.abs(slope).max() < 1e-3 and abs((w * z).sum() - (w * u).sum()) < 1e-2
            assert u[w > 0].min() - 1e-5 <= z.min() and z.max() <= u[w > 0].max() + 1e-5
        assert got[i].other == "kept"


def test_smoothing_changes_only_the_cells(spark, sf0001):
    plain = {tuple(r)[:3]: r for r in catalog.consumption_frequency(spark, sf0001).collect()}
    for row in studies.smoothed_frequency(spark, sf0001).collect():
        assert tuple(row)[:-1] == tuple(plain[tuple(row)[:3]])[:-1] and row.cells.keys() == set(S.CELLS)


def test_profile_grows_by_deliveries_without_earlier_records(spark, data_root, tmp_path):
    records = typed_member_log(spark.read.parquet(f"{data_root}/sf0.01/envois_affilies.parquet"))
    rows = records.collect()
    days = sorted({r.date_extraction for r in rows})
    path = str(tmp_path / "profile")
    # The second part holds younger files and late records of older ones.
    late = (records.date_extraction >= days[20]) | (records.id_envoi % 10 == 0)
    deliveries.add_deliveries(records.where(~late), path)
    deliveries.add_deliveries(records.where(late), path)
    got = {r.date_extraction: r for r in deliveries.running_profile(spark, path).collect()}
    assert sorted(got) == days
    for day, row in got.items():
        own = [r for r in rows if r.date_extraction <= day]
        bases = np.array([r.assiette_cotisation for r in own if r.assiette_cotisation and r.assiette_cotisation > 0])
        assert (row.n_envois, row.n_sexe_manquant, row.n_assiettes) == (len(own), sum(r.sexe is None for r in own), len(bases))
        assert abs(row.n_personnes / len({r.id_beneficiaire for r in own}) - 1) < 0.05
        for name, p in deliveries.QUANTILES.items():
            assert (bases < row[name]).mean() <= p + 0.01 and (bases <= row[name]).mean() >= p - 0.01
