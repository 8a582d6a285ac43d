"""Typing of the raw extracts: one projection per extract, no row dropped.

Dates parse with the extract's pattern (impossible dates become null), decimal
text with a comma or a point becomes a double, category spellings are mapped
to their vocabulary ignoring case and accents. Ids are kept exactly as stored:
the joins compare them as text. A column absent from the raw extract is absent
from the typed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestats import schema as S
from carestats.functions.parsing import (
    canonical,
    clean_text,
    parse_date,
    parse_decimal,
    parse_int,
    parse_sex,
)


def _mdy(name: str) -> Column:
    return parse_date(F.col(name), S.PATTERN_MDY, S.REGEX_MDY)


def _ymd(name: str) -> Column:
    return parse_date(F.col(name), S.PATTERN_YMD, S.REGEX_YMD)


def _typed(raw: DataFrame, names: list[str], rules: dict[str, Column]) -> DataFrame:
    """Columns ``names`` of ``raw``, those with a rule typed by it, the others as stored."""
    return raw.select(*[rules.get(n, F.col(n)).alias(n) for n in names if n in raw.columns])


def typed_members(raw: DataFrame) -> DataFrame:
    """Members with dates, base, months and categories typed."""
    return _typed(raw, S.MEMBERS_RAW.fieldNames(), _member_rules())


def typed_member_log(raw: DataFrame) -> DataFrame:
    """Member records as sent over time, typed like members, with their id and extraction time."""
    return _typed(raw, ["id_envoi", "date_extraction", *S.MEMBERS_RAW.fieldNames()], _member_rules())


def _member_rules() -> dict[str, Column]:
    return {
        "type_adherent": canonical(F.col("type_adherent"), S.TYPE_ADHERENT),
        "type_beneficiaire": canonical(F.col("type_beneficiaire"), S.TYPE_BENEFICIAIRE),
        "dnaissance": _mdy("dnaissance"),
        "sexe": parse_sex(F.col("sexe")),
        "assiette_cotisation": parse_decimal(F.col("assiette_cotisation")),
        "date_fermeture_droits": _ymd("date_fermeture_droits"),
        "ville": clean_text(F.col("ville")),
        "date_immatriculation": _mdy("date_immatriculation"),
        "nombre_mois": parse_int(F.col("nombre_mois")),
    }


def typed_agreements(raw: DataFrame) -> DataFrame:
    """Agreements with upper-cased illness codes and typed dates.

    A null end date means open-ended; an end before the start is kept.
    """
    return _typed(raw, S.AGREEMENTS_RAW.fieldNames(), {
        "code_ald_alc": F.upper(F.trim(F.col("code_ald_alc"))),
        "date_debut_accord_ald": _ymd("date_debut_accord_ald"),
        "date_fin_accord_ald": _ymd("date_fin_accord_ald"),
    })


CLAIM_DATES = ("date_debut_soin", "date_reception", "date_liquidation", "date_paiement")


def typed_claims(raw: DataFrame) -> DataFrame:
    """Claim lines with the four dates typed and sector / act type spelled canonically.

    Re-sent and corrected lines stay as rows; ``code_acte`` keeps its case.
    """
    return _typed(raw, S.CLAIMS_RAW.fieldNames(), {
        **{c: _ymd(c) for c in CLAIM_DATES},
        "libelle_acte": clean_text(F.col("libelle_acte")),
        "secteur_de_soins": canonical(F.col("secteur_de_soins"), S.SECTEURS),
        "type_acte": canonical(F.col("type_acte"), S.TYPES_ACTE),
    })


def typed_drugs(raw: DataFrame) -> DataFrame:
    """Drug deliveries with act type and drug kind spelled canonically.

    ``code_medic`` stays as stored: a code that lost its leading zeros is
    another code.
    """
    return _typed(raw, S.DRUGS_RAW.fieldNames(), {
        "classe_therapeutique": clean_text(F.col("classe_therapeutique")),
        "type_medicament": canonical(F.col("type_medicament"), S.TYPES_MEDICAMENT),
        "type_acte_m": canonical(F.col("type_acte_m"), S.TYPES_ACTE),
    })
