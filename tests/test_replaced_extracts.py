"""Results follow the extracts: replaced files, missing tables, and reruns."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq

from carestats.plans import catalog, jobs


def _copy(data_root, target, *names):
    for name in names:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", target / f"{name}.parquet")
    return str(target)


def test_a_replaced_extract_gives_new_totals_in_the_same_session(spark, data_root, tmp_path):
    source = _copy(data_root, tmp_path, "affilies", "accords_ald", "prestations")
    before = catalog.consumption_matrix(spark, source).agg({"qt_totale": "sum"}).first()[0]
    claims = pq.read_table(f"{source}/prestations.parquet")
    pq.write_table(claims.slice(0, len(claims) // 2), f"{source}/prestations.parquet")
    after = catalog.consumption_matrix(spark, source).agg({"qt_totale": "sum"}).first()[0]
    assert 0 < after < before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_the_drug_export_needs_no_claims(spark, data_root, tmp_path):
    source = _copy(data_root, tmp_path, "affilies", "accords_ald", "delivrances")
    assert jobs.drug_frequency_export(spark, source, str(tmp_path / "out")).count() > 0


def test_a_rerun_becomes_the_current_run(spark, data_root, tmp_path):
    source, out = f"{data_root}/sf0.001", str(tmp_path)
    jobs.actuarial_inputs_run(spark, source, out)
    first = jobs.current_run(spark, out)
    jobs.actuarial_inputs_run(spark, source, out)
    assert jobs.current_run(spark, out) != first
