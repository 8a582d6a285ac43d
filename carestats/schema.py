"""Canonical column names, raw extract schemas, vocabularies and demographic cells."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extract schemas, as the source system delivers them (text where it writes text).
MEMBERS_RAW = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "id_beneficiaire",
            "id_adherent",
            "type_adherent",
            "type_beneficiaire",
            "dnaissance",
            "sexe",
            "assiette_cotisation",
            "date_fermeture_droits",
            "ville",
            "date_immatriculation",
            "nombre_mois",
        )
    ]
)

AGREEMENTS_RAW = T.StructType(
    [
        T.StructField("id_adherent_ald", T.StringType()),
        T.StructField("id_beneficiaire_ald", T.StringType()),
        T.StructField("rang_ald", T.IntegerType()),
        T.StructField("code_ald_alc", T.StringType()),
        T.StructField("date_debut_accord_ald", T.StringType()),
        T.StructField("date_fin_accord_ald", T.StringType()),
    ]
)

CLAIMS_RAW = T.StructType(
    [
        T.StructField("id_prestation", T.LongType()),
        T.StructField("id_adherent_c", T.StringType()),
        T.StructField("id_beneficiaire_c", T.StringType()),
        T.StructField("rang", T.IntegerType()),
        T.StructField("date_debut_soin", T.StringType()),
        T.StructField("date_reception", T.StringType()),
        T.StructField("date_liquidation", T.StringType()),
        T.StructField("date_paiement", T.StringType()),
        T.StructField("code_acte", T.StringType()),
        T.StructField("libelle_acte", T.StringType()),
        T.StructField("secteur_de_soins", T.StringType()),
        T.StructField("type_acte", T.StringType()),
        T.StructField("coeff", T.IntegerType()),
        T.StructField("quantite", T.IntegerType()),
        T.StructField("prix_unitaire", T.DoubleType()),
        T.StructField("taux_remboursement", T.DoubleType()),
        T.StructField("montant_rembourse", T.DoubleType()),
        T.StructField("montant_engage", T.DoubleType()),
    ]
)

DRUGS_RAW = T.StructType(
    [
        T.StructField("id_delivrance", T.LongType()),
        T.StructField("id_adherent_m", T.StringType()),
        T.StructField("id_beneficiaire_m", T.StringType()),
        T.StructField("rang_m", T.IntegerType()),
        T.StructField("quantite_medic", T.IntegerType()),
        T.StructField("taux_remboursement_m", T.DoubleType()),
        T.StructField("prix_unitaire_m", T.DoubleType()),
        T.StructField("classe_therapeutique", T.StringType()),
        T.StructField("type_medicament", T.StringType()),
        T.StructField("montant_rembourse_m", T.DoubleType()),
        T.StructField("type_acte_m", T.StringType()),
        T.StructField("code_medic", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "affilies": MEMBERS_RAW,
    "accords_ald": AGREEMENTS_RAW,
    "prestations": CLAIMS_RAW,
    "delivrances": DRUGS_RAW,
}

#: Columns without which an extract is of no use. Any other column may be absent: a replacement
#: rule takes its place where an input needs it.
REQUIRED_COLUMNS = {
    "affilies": (
        "id_beneficiaire", "type_adherent", "type_beneficiaire", "dnaissance", "sexe", "assiette_cotisation",
        "date_immatriculation",
    ),
    "accords_ald": ("id_beneficiaire_ald", "date_debut_accord_ald", "date_fin_accord_ald"),
    "prestations": (
        "id_beneficiaire_c", "date_debut_soin", "code_acte", "quantite", "prix_unitaire", "taux_remboursement",
        "montant_rembourse",
    ),
    "delivrances": ("id_beneficiaire_m", "quantite_medic", "taux_remboursement_m", "prix_unitaire_m", "code_medic"),
}

# Category vocabularies: the canonical spellings each category column maps to.
TYPE_ADHERENT = ("Actif", "Retraité/Invalide", "Inactif", "Orphelin", "Veuf")
TYPE_BENEFICIAIRE = (
    "Adhérent",
    "Conjoint",
    "Enfant",
    "Conjoint droit maintenu",
    "Enfant droit maintenu",
)
SEXES = ("M", "F")
SECTEURS = ("Public", "Privé")
TYPES_ACTE = ("Ambulatoire", "Hospitalisation")
TYPES_MEDICAMENT = ("Générique", "Princeps", "Biosimilaire")

HOLDER = "Adhérent"
SPOUSE = "Conjoint"
CHILD = "Enfant"
ACTIVE = "Actif"
RETIRED = "Retraité/Invalide"
WIDOWED = "Veuf"
AMBULATORY = "Ambulatoire"
HOSPITAL = "Hospitalisation"
PHARMACY_LABEL = "Pharmacie"

# Date patterns of the extracts: Spark pattern and the regular expression a
# value must match in full before it is parsed.
PATTERN_MDY = "M/d/yyyy"
REGEX_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
PATTERN_YMD = "yyyyMMdd"
REGEX_YMD = r"^[0-9]{8}$"

#: The date columns of each extract: how users know the pattern, Spark's pattern and the shape.
MDY = ("MM/dd/yyyy", PATTERN_MDY, REGEX_MDY)
YMD = ("yyyyMMdd", PATTERN_YMD, REGEX_YMD)
DATE_COLUMNS = {
    "affilies": {"dnaissance": MDY, "date_immatriculation": MDY, "date_fermeture_droits": YMD},
    "accords_ald": {"date_debut_accord_ald": YMD, "date_fin_accord_ald": YMD},
    "prestations": {c: YMD for c in ("date_debut_soin", "date_reception", "date_liquidation", "date_paiement")},
}

# Demographic cells: chronic-illness flag x sex x five-year age band.
ALD_VALUES = (0, 1)
AGE_BANDS = tuple(range(1, 23))
CELLS = tuple(
    f"{ald}_{sexe}_{band}" for ald in ALD_VALUES for sexe in SEXES for band in AGE_BANDS
)
"""The 88 cell names ``{is_ALD}_{sexe}_{age_q}``, from 0_M_1 to 1_F_22."""

MAX_AGE = 110
"""Ages laid out in age tables run from 0 to this value."""
