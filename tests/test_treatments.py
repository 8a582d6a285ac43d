"""Treated extracts and studies over current records: laws that hold on any extract."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from carestats.plans import catalog, studies
from tests.compare import diff


def test_repeated_claim_rows_do_not_change_the_current_frequency(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("affilies", "accords_ald"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    claims = pq.read_table(f"{source}/prestations.parquet")
    pq.write_table(pa.concat_tables([claims, claims.slice(5)]), tmp_path / "prestations.parquet")
    once = studies.claims_deduplicated_frequency(spark, source).collect()
    assert diff(studies.claims_deduplicated_frequency(spark, str(tmp_path)).collect(), once) == []


def test_headcounts_of_all_records_and_of_current_members(spark, data_root):
    odd = f"{data_root}/odd"
    rows = studies.members_current_flags(spark, odd).where("input_name = 'dormant'").collect()
    log = pq.read_table(f"{odd}/envois_affilies.parquet", columns=["id_beneficiaire"]).column(0)
    assert round(sum(r.effectif_envois for r in rows), 6) == len(log)
    assert round(sum(r.effectif_courant for r in rows), 6) == len(log.unique())
