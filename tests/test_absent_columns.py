"""Extracts may lack optional columns, which is not the same as a column of nulls."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from carestats.plans import catalog


@pytest.fixture
def reduced(data_root, tmp_path):
    """A function that copies the extracts without the columns it is given."""

    def copy(*absent):
        for name in ("affilies", "accords_ald", "prestations", "delivrances"):
            table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
            pq.write_table(table.drop_columns([c for c in absent if c in table.column_names]), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return copy


def test_without_months_bases_follow_the_join_month(spark, sf0001, reduced):
    source = reduced("nombre_mois")
    got = catalog.prepared_members(spark, source).select("id_beneficiaire", "assiette_cotisation_annualisee")
    want = catalog.annualised_base_no_months(spark, sf0001).select("id_beneficiaire", "assiette_cotisation_annualisee")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert {r.densite_travail for r in catalog.activity_density(spark, source).collect()} == {1.0}


def test_without_reception_dates_the_cutoff_asks_for_care_and_settlement(spark, sf0001, reduced):
    want = catalog.typed_claims(spark, sf0001).where("year(date_debut_soin) <= 2023 and year(date_liquidation) <= 2023")
    assert catalog.claims_cutoff(spark, reduced("date_reception")).count() == want.count() > 0


def test_without_act_types_and_amounts(spark, reduced):
    source = reduced("type_acte", "type_acte_m", "montant_rembourse_m", "coeff")
    shares = {round(r.part_amb, 9) for r in catalog.consumption_matrix(spark, source).collect() if r.part_amb is not None}
    assert shares == {0.8}
    for r in catalog.drug_matrix(spark, source).collect():
        assert r.part_amb == 1.0
        assert r.montant_engage_moy == pytest.approx(r.prix_unitaire_m * r.taux_remboursement_m)


def test_a_required_column_is_named(spark, reduced):
    with pytest.raises(ValueError, match="prestations.*montant_rembourse"):
        catalog.consumption_matrix(spark, reduced("montant_rembourse"))
