"""Matrices and frequencies checked against a brute-force computation from
the joined claim rows, and the invariants between the consumption tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from carestats import schema as S
from carestats.plans import catalog
from carestats.sql_reference import reference_sql
from tests.compare import duckdb_rows


def _cell(ald, sexe, age_q):
    if ald in (0, 1) and sexe in ("M", "F") and age_q is not None and 1 <= age_q <= 22:
        return f"{ald}_{sexe}_{age_q}"
    return None


def _is_pharmacy(code):
    return code is not None and code[:2] in ("ph", "Ph", "PH")


@pytest.fixture(scope="module")
def joined_rows(sf0001):
    cols, rows = duckdb_rows(sf0001, reference_sql("claims_members_join"))
    return [dict(zip(cols, r)) for r in rows]


@pytest.fixture(scope="module")
def exposure(joined_rows):
    n = defaultdict(int)
    for r in joined_rows:
        c = _cell(r["is_ALD"], r["sexe"], r["age_q"])
        if c:
            n[c] += 1
    return n


def _kept(r):
    return (
        r["sexe"] is not None
        and (r["prix_unitaire"] or 0) > 0
        and (r["quantite"] or 0) > 0
        and (r["taux_remboursement"] or 0) > 0
    )


def test_frequency_is_matrix_over_exposure(spark, sf0001):
    matrix = {(r.code_acte, r.prix_unitaire, r.taux_remboursement): r for r in catalog.consumption_matrix(spark, sf0001).collect()}
    exposure = {r.cell: r.n for r in catalog.category_exposure(spark, sf0001).collect()}
    assert len(exposure) == 88
    for row in catalog.consumption_frequency(spark, sf0001).collect():
        m = matrix[(row.code_acte, row.prix_unitaire, row.taux_remboursement)]
        assert row.qt_totale == m.qt_totale
        for c in S.CELLS:
            want = 0.0 if exposure[c] == 0 else 1000.0 * m.cells[c] / exposure[c]
            assert math.isclose(row.cells[c], want, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("name", ["reconcile_consumption", "reconcile_pharmacy", "reconcile_drug"])
def test_reconciliation_splits_quantity(spark, sf0001, name):
    row = getattr(catalog, name)(spark, sf0001).collect()[0]
    assert row.qt_cells + row.qt_unallocated == row.qt_totale
    assert row.montant_rembourse_pre is not None and row.montant_rembourse_post is not None


def test_hot_person_with_copies_counts_every_pair(spark):
    """One person with many member copies and many lines (made-up rows):
    every line counts once per copy, in the matrix and in the exposure."""
    from carestats.operators import consumption as C

    copies, lines = 40, 300
    members = spark.createDataFrame(
        [("HOT", 0, "F", 8)] * copies + [("B2", 1, "M", 3), ("B3", None, "M", 3)],
        "id_beneficiaire string, is_ALD int, sexe string, age_q long",
    )
    rows = [("HOT", "CNS", 25.0, 70.0, 2, "Ambulatoire", 30.0, 17.5)] * lines
    rows += [("B2", "CNS", 25.0, 70.0, 1, "Hospitalisation", None, 17.5), ("B3", "CNS", 25.0, 70.0, 5, None, 1.0, 1.0)]
    rows += [("NOBODY", "CNS", 25.0, 70.0, 1, None, 1.0, 1.0), ("B2", "PH1", 5.0, 65.0, 3, None, 1.0, 1.0)]
    claims = spark.createDataFrame(
        rows,
        "id_beneficiaire_c string, code_acte string, prix_unitaire double, taux_remboursement double, "
        "quantite_calcule int, type_acte string, montant_engage double, montant_rembourse double",
    ).withColumn("quantite", spark_col("quantite_calcule"))
    per_person = C.line_measures(claims, C.CLAIM_LINES)
    joined = C.with_members(per_person, members, C.CLAIM_LINES)
    kept = C.kept_lines(joined, C.mean_rate(per_person, C.CLAIM_LINES), C.CLAIM_LINES, False)
    matrix = {r.code_acte: r for r in C.consumption_matrix(kept).collect()}
    row = matrix["CNS"]
    assert row.taux_remboursement == 0.7
    assert row.qt_totale == copies * lines * 2 + 1 + 5
    assert row.cells["0_F_8"] == copies * lines * 2 and row.cells["1_M_3"] == 1
    assert row.qt_unallocated == 5  # the flag of B3 is unknown
    assert abs(row.part_amb - copies * lines * 2 / row.qt_totale) < 1e-12
    assert abs(row.montant_engage_moy - (copies * lines * 30.0 + 1.0) / row.qt_totale) < 1e-9
    exposure = C.line_exposure(joined).first()
    assert exposure["__e29"] == copies * lines  # cell 0_F_8
    assert exposure["__e46"] == 2  # cell 1_M_3: one CNS and one pharmacy line


def spark_col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_frequency_exports_equal_their_queries(spark, sf0001):
    from carestats.plans import jobs

    acts = {(r.code_acte, r.prix_unitaire, r.taux_remboursement): r for r in catalog.consumption_frequency(spark, sf0001).collect()}
    pharmacy = {r.taux_remboursement: r for r in catalog.pharmacy_frequency(spark, sf0001).collect()}
    exported = jobs.consumption_frequency_export(spark, sf0001).collect()
    assert len(exported) == len(acts) + len(pharmacy)
    for row in exported:
        if row.matrix == "actes":
            want = acts[(row.code_acte, row.prix_unitaire, row.taux_remboursement)]
            assert (row.part_amb, row.montant_engage_moy, row.qt_totale) == (want.part_amb, want.montant_engage_moy, want.qt_totale)
        else:
            want = pharmacy[row.taux_remboursement]
            assert (row.prix_unitaire, row.part_amb, row.montant_engage_moy) == (want.prix_unitaire_moy, want.part_amb_moy, want.prix_engage_moy)
        assert row.cells == want.cells
    drugs = {(r.code_medic, r.prix_unitaire_m, r.taux_remboursement_m): r.cells for r in catalog.drug_frequency(spark, sf0001).collect()}
    exported_drugs = jobs.drug_frequency_export(spark, sf0001).collect()
    assert {(r.code_medic, r.prix_unitaire_m, r.taux_remboursement_m): r.cells for r in exported_drugs} == drugs
