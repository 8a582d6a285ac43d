"""Operators on small frames built here, with odd rows: nulls, repeated
rows, spellings outside the vocabularies and impossible dates. All values
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carestats.operators import agreements, claims, members, typed
from carestats.schema import AGREEMENTS_RAW, CLAIMS_RAW, MEMBERS_RAW


def _members(spark, rows):
    return spark.createDataFrame(rows, MEMBERS_RAW)


def test_typing_of_odd_member_values(spark):
    rows = [
        ("B1", "A1", " ACTIF", "Adherent", "3/7/1961", " m", " 2345,67", "20230230", "  Ville ", "12/31/2023", "12,5"),
        ("B2", None, "retraité/invalide", "Adhérent", "02/29/2023", "x", "n/a", "20240229", "", "1/5/2023", "14"),
        ("B3", "A1", "Autre", None, "20/02/1940", None, "-12.5", None, None, " 07/01/2000 ", "0"),
    ]
    out = {r.id_beneficiaire: r for r in typed.typed_members(_members(spark, rows)).collect()}
    b1, b2, b3 = out["B1"], out["B2"], out["B3"]
    assert (b1.type_adherent, b1.type_beneficiaire, b1.sexe) == ("Actif", "Adhérent", "M")
    assert b1.dnaissance == dt.date(1961, 3, 7) and b1.assiette_cotisation == 2345.67
    assert b1.date_fermeture_droits is None and b1.ville == "Ville" and b1.nombre_mois is None
    assert (b2.type_adherent, b2.type_beneficiaire, b2.sexe) == ("Retraité/Invalide", "Adhérent", None)
    assert b2.dnaissance is None and b2.assiette_cotisation is None
    assert b2.date_fermeture_droits == dt.date(2024, 2, 29) and b2.ville is None and b2.nombre_mois == 14
    assert b3.type_adherent == "Autre" and b3.dnaissance is None and b3.assiette_cotisation == -12.5
    assert b3.date_immatriculation == dt.date(2000, 7, 1) and b3.nombre_mois == 0


def test_flags_and_annualised_base(spark):
    rows = [
        ("B1", "A1", "Actif", "Adhérent", "01/01/1980", "M", "1000", None, None, "03/15/2023", None),
        ("B2", "A2", "Actif", "Adhérent", "01/01/1980", "F", "1000", None, None, "03/15/2020", "6"),
        ("B3", "A2", "Actif", "Conjoint", "01/01/1980", "M", "1000", None, None, None, "0"),
        ("B4", "A3", "Veuf", "Adhérent", None, None, None, None, None, None, "24"),
    ]
    flagged = members.member_flags(typed.typed_members(_members(spark, rows)), 2023)
    out = {r.id_beneficiaire: r for r in members.annualised_base(flagged).collect()}
    assert (out["B1"].adherent_actif, out["B1"].adherent_nvx_actif, out["B1"].adherent_ancien_actif) == (1, 1, 0)
    assert (out["B2"].adherent_nvx_actif, out["B2"].adherent_ancien_actif) == (0, 1)
    assert out["B3"].adherent_actif == 0 and out["B3"].type_benef == "Conjoint"
    assert out["B4"].adherent_conjoint_survivant == 1 and out["B4"].age is None
    assert out["B1"].assiette_cotisation_annualisee == 0.0
    assert out["B2"].assiette_cotisation_annualisee == 2000.0
    assert out["B3"].assiette_cotisation_annualisee == 0.0
    assert out["B4"].assiette_cotisation_annualisee is None
    no_months = {r.id_beneficiaire: r for r in members.annualised_base_from_join_month(flagged).collect()}
    assert no_months["B1"].assiette_cotisation_annualisee == 1000 * 12 / 9
    assert no_months["B2"].assiette_cotisation_annualisee == 1000.0
    assert no_months["B3"].assiette_cotisation_annualisee is None


def test_repair_age_rules_and_null_groups(spark):
    # Birth years give ages on 31 Dec 2023.
    rows = [
        ("B1", "A1", "Actif", "Adhérent", "01/01/2013", "M", None, None, None, None, None),  # 10 -> 15
        ("B2", "A1", "Actif", "Adhérent", "01/01/1943", "M", None, None, None, None, None),  # 80 -> m0
        ("B3", "A1", "Actif", "Adhérent", "01/01/1983", "M", None, None, None, None, None),  # 40 kept
        ("B3", "A1", "Actif", "Adhérent", "01/01/1983", "M", None, None, None, None, None),  # repeated row
        ("B4", "A2", "Veuf", "Adhérent", "01/01/2013", "F", None, None, None, None, None),  # 10 -> 16
        ("B5", "A2", "Veuf", "Adhérent", "01/01/1900", "F", None, None, None, None, None),  # 123 -> m0 (null)
        ("B6", "A3", None, "Enfant", None, None, None, None, None, None, None),  # null age, null groups
        ("B7", "A3", None, "Enfant", "01/01/2013", None, None, None, None, None, None),  # 10 kept
    ]
    flagged = members.member_flags(typed.typed_members(_members(spark, rows)), 2023)
    out = {}
    for r in members.repair_age(flagged).collect():
        out.setdefault(r.id_beneficiaire, r)
    m0_active_m = (80 + 40 + 40) / 3  # 10 is plausible too: 0 < 10 < 110
    m0_active_m = (10 + 80 + 40 + 40) / 4
    assert out["B1"].age_corr == 15.0
    assert out["B2"].age_corr == m0_active_m
    assert out["B3"].age_corr == 40.0 and out["B3"].age_q == 9
    assert out["B4"].age_corr == 16.0
    assert out["B5"].age_corr == 10.0  # m0 of (Veuf, Adhérent, F) = mean of {10}
    assert out["B6"].age_corr == 10.0  # m0 of the null group = mean of {10}
    assert out["B7"].age_corr == 10.0
    ages = [10, 80, 40, 40, 10, 123, 10]
    assert abs(out["B1"].age_moy - sum(ages) / len(ages)) < 1e-12


def test_repair_sex_and_base(spark):
    rows = [
        ("B1", "A1", "Actif", "Adhérent", None, None, "0", None, None, None, None),
        ("B2", "A1", "Actif", "Conjoint", None, "F", None, None, None, None, None),
        ("B3", "A2", "Actif", "Adhérent", None, "M", "1000", None, None, None, None),
        ("B4", "A2", "Actif", "Conjoint", None, None, None, None, None, None, None),
        ("B5", None, "Actif", "Conjoint", None, None, None, None, None, None, None),
        ("B6", "A3", "Actif", "Adhérent", None, None, "-5", None, None, None, None),
    ]
    t = typed.typed_members(_members(spark, rows))
    sex = {r.id_beneficiaire: r.sexe_corr for r in members.repair_sex(t).collect()}
    assert sex == {"B1": "M", "B2": "F", "B3": "M", "B4": "F", "B5": None, "B6": None}
    base = {r.id_beneficiaire: r.assiette_corr for r in members.repair_base(t).collect()}
    assert base["B1"] is None  # no positive base among (Actif, null sex) holders
    assert base["B3"] == 1000.0 and base["B2"] is None and base["B6"] is None


def test_ald_flag_needs_both_dates(spark):
    rows = [
        ("A1", "B1", 1, "ald01 ", "20200101", "20250101"),
        ("A1", "B1", 2, "ALD02", "20200101", None),
        ("A2", "B2", 1, "ALD03", "20200101", None),
        ("A3", "B3", 1, "ALD04", "20230230", "20250101"),
        ("A3", "B3", 1, "ALD04", "20230230", "20250101"),
    ]
    t = typed.typed_agreements(spark.createDataFrame(rows, AGREEMENTS_RAW))
    assert {r.code_ald_alc for r in t.collect()} >= {"ALD01", "ALD02"}
    flags = {r.id_beneficiaire_ald: r.is_ALD for r in agreements.ald_flag(t, 2023).collect()}
    assert flags == {"B1": 1, "B2": 0, "B3": 0}


def _claim(i, person, care, recep, liq, code="CNS", q=1, coeff=None, price=10.0, rate=70.0):
    return (i, "A1", person, 1, care, recep, liq, None, code, " Libellé ", "Prive", "ambulatoire", coeff, q, price, rate, 7.0, 10.0)


def test_cutoff_late_rates_and_measures(spark):
    rows = [
        _claim(1, "B1", "20230101", "20230105", "20230110", coeff=2),
        _claim(2, "B1", "20231220", "20240105", "20240110"),
        _claim(3, "B1", "20231220", "20231230", "20240110", rate=120.0),
        _claim(4, "B1", "2023-05-04", "20230105", "20230110"),
        _claim(5, "B1", "20240101", "20240105", "20240110"),
    ]
    t = typed.typed_claims(spark.createDataFrame(rows, CLAIMS_RAW))
    rates = claims.late_claim_rates(t, 2023).collect()[0]
    assert (rates.Base_initiale, rates.Sinistres_annee) == (5, 3)
    assert rates.Nb_tardifs == 1 / 3 and rates.Nb_tardifs_liquidation == 1 / 3
    prepared = claims.prepare_claims(t, 2023).collect()
    assert [r.id_prestation for r in prepared] == [1]
    only = prepared[0]
    assert only.quantite_calcule == 2 and only.taux_remboursement == 0.7
    assert only.secteur_de_soins == "Privé" and only.type_acte == "Ambulatoire" and only.libelle_acte == "Libellé"


def test_versions_settled_later_hide_older_ones_without_their_values(spark):
    def line(number, care, settled, label, amount):
        return (number, "A1", "B1", 1, care, care, settled, settled, "K1", label, "Public", "Ambulatoire", 1, 1, 10.0, 80.0, amount, 10.0)

    rows = [
        line(1, "20230301", "20230401", "a", 8.0), line(1, "20230301", "20240102", "a", 9.0),  # corrected after the year
        line(2, "20230301", "20230401", "b", 8.0), line(2, "20230301", "20230401", "a", 9.0),  # settled on one day
        line(3, "20230301", None, "a", 8.0), line(3, "20230301", "20230401", None, None), line(3, "20230301", "20230401", None, None),
        line(4, "20230301", None, None, 8.0), line(5, "20240105", "20231231", "a", 8.0), line(6, None, "20240201", "a", 8.0),
        line(None, "20230301", "20230401", "a", 8.0),
    ]
    lines = typed.typed_claims(spark.createDataFrame(rows, CLAIMS_RAW))
    emptied = claims.emptied_after(lines, 2023)
    assert emptied.schema == lines.schema and emptied.count() == len(rows)
    for row in emptied.where("date_liquidation >= '2024-01-01'").collect():
        assert {name for name, value in row.asDict().items() if value is not None} == {"id_prestation", "date_liquidation"}
    current = claims.claims_cutoff(claims.current_lines(emptied), 2023).collect()
    assert sorted((r.id_prestation or 0, r.libelle_acte, r.montant_rembourse) for r in current) == [(0, "a", 8.0), (2, "b", 8.0), (3, None, None)]
    assert sorted(map(str, current)) == sorted(map(str, claims.claims_cutoff(claims.current_lines(lines), 2023).collect()))


def test_rates_are_capped_after_unit_choice(spark):
    df = spark.createDataFrame([(60.0,), (120.0,), (None,)], "taux_remboursement double")
    out = [r.taux_remboursement for r in claims.rates_on_unit_scale(df, "taux_remboursement").collect()]
    assert out == [0.6, 1.0, None]
    fractions = spark.createDataFrame([(0.6,), (1.2,)], "taux_remboursement double")
    assert [r.taux_remboursement for r in claims.rates_on_unit_scale(fractions, "taux_remboursement").collect()] == [0.6, 1.0]


def test_building_plans_reads_footers_only(spark, sf0001):
    from carestats.plans import catalog

    sc = spark.sparkContext
    sc.setJobGroup("laziness", "building plans only")
    for name in ["prepared_members", "consumption_frequency", "ald_prevalence", "missing_profile", "repair_age"]:
        getattr(catalog, name)(spark, sf0001)
    sc._jsc.sc().listenerBus().waitUntilEmpty()  # the tracker learns of a job before it knows the job's stages
    tracker = sc.statusTracker()
    tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup("laziness") for s in tracker.getJobInfo(j).stageIds]
    assert set(tasks) == {1} and len(tasks) <= 12  # one footer per extract that a plan reads
    sc.setJobGroup("", "")


def test_late_rates_without_reception_column(spark):
    rows = [
        _claim(1, "B1", "20230101", "20230105", "20230110"),
        _claim(2, "B1", "20231220", "20240105", "20240110"),
    ]
    t = typed.typed_claims(spark.createDataFrame(rows, CLAIMS_RAW)).drop("date_reception")
    rates = claims.late_claim_rates(t, 2023).collect()[0]
    assert rates.Nb_tardifs == 0.0 and rates.Nb_tardifs_liquidation == 0.5
    assert [r.id_prestation for r in claims.claims_cutoff(t, 2023).collect()] == [1]


def test_default_ambulatory_share_without_act_type(spark):
    from carestats.operators import consumption as C

    lines = spark.createDataFrame(
        [("B1", "CNS", 10.0, 70.0, 4, 1.0, 1.0)],
        "id_beneficiaire_c string, code_acte string, prix_unitaire double, taux_remboursement double, "
        "quantite int, montant_engage double, montant_rembourse double",
    ).withColumn("quantite_calcule", F.col("quantite"))
    row = C.line_measures(lines, C.CLAIM_LINES, default_ambulatory_share=0.8).first()
    assert row.qt == 4 and abs(row.qt_amb - 3.2) < 1e-12


def test_current_members_keeps_latest_resend(spark):
    # Made-up re-sends: a later copy carries another base and an end of rights.
    rows = [
        ("B1", "A1", "Actif", "Adhérent", "01/01/1980", "F", "1000", None, "V", "01/01/2010", "12"),
        ("B1", "A1", "Actif", "Adhérent", "01/01/1980", "F", "1200", "20240705", "V", "01/01/2010", "12"),
        ("B1", "A1", "Actif", "Adhérent", "01/01/1980", "F", "1100", "20230101", "V", "01/01/2010", "12"),
        ("B2", "A2", "Veuf", "Adhérent", None, "M", None, None, None, None, None),
        ("B2", "A2", "Veuf", "Adhérent", "01/01/1950", "M", "900", None, None, None, None),
        ("B3", "A3", "Actif", "Enfant", "01/01/2010", "M", None, None, "W", None, None),
        ("B3", "A3", "Actif", "Enfant", "01/01/2010", "M", None, None, "W", None, None),
    ]
    t = typed.typed_members(_members(spark, rows))
    out = {r.id_beneficiaire: r for r in members.current_members(t).collect()}
    assert len(out) == 3
    assert out["B1"].assiette_cotisation == 1200.0 and out["B1"].date_fermeture_droits == dt.date(2024, 7, 5)
    assert out["B2"].assiette_cotisation == 900.0  # the most filled-in copy
    assert out["B3"].ville == "W"
    assert members.current_members(t).columns == t.columns
