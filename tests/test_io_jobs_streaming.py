"""Delimited text, whole jobs and streaming ingestion, run on scratch
folders of their own."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from carestats.plans import catalog, jobs


def test_export_round_trip_equals_headcount(spark, sf0001):
    want = sorted(catalog.active_headcount(spark, sf0001).collect())
    got = sorted(jobs.export_roundtrip(spark, sf0001).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a.age == b.age and a.sexe == b.sexe
        assert abs(a.effectifs_actifs_cotisants - b.effectifs_actifs_cotisants) < 1e-9


def test_prepare_jobs_write_every_row(spark, sf0001):
    out = tempfile.mkdtemp(prefix="carestats-jobs-")
    members = jobs.prepare_members(spark, sf0001, out)
    assert members.count() == catalog.typed_members(spark, sf0001).count()
    claims = jobs.prepare_claims(spark, sf0001, out)
    assert claims.count() == catalog.claims_cutoff(spark, sf0001).count()


def test_full_run_is_repeatable_and_never_appends(spark, sf0001):
    out = tempfile.mkdtemp(prefix="carestats-run-")
    first = dict(jobs.actuarial_inputs_run(spark, sf0001, out).collect())
    second = dict(jobs.actuarial_inputs_run(spark, sf0001, out).collect())
    assert first == second
    assert set(first) == {
        "population_inputs_export", "age_sex_table_export", "distribution_export",
        "consumption_frequency_export", "drug_frequency_export", "unmatched_ald", "unmatched_claims",
        "late_claim_rates", "reconcile_consumption", "reconcile_pharmacy", "reconcile_drug",
    }
    assert first["late_claim_rates"] == 1 and first["unmatched_ald"] == 1
    assert sum(name.startswith("run-") for name in os.listdir(os.path.join(out, "actuarial_inputs"))) == 2
