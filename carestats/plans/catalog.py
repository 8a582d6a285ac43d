"""Named queries: each takes ``(spark, source_dir)`` — a folder holding the
extracts as parquet tables — and returns a lazy DataFrame for inventory year
2023. They are the entry points a scheduler or notebook calls; the operators
underneath take DataFrames and a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats import schema as S
from carestats.operators import categories, consumption, inputs, joins, layout, members, quality
from carestats.operators import claims as claim_ops
from carestats.plans.graph import Extracts
from carestats.sources import extracts

# typing --------------------------------------------------------------------


def typed_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members typed: dates, decimal bases, months, canonical categories."""
    return Extracts(spark, source_dir).typed_members


def typed_agreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chronic-illness agreements typed: dates, upper-case illness codes."""
    return Extracts(spark, source_dir).typed_agreements


def typed_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines typed: four dates, canonical sector and act type."""
    return Extracts(spark, source_dir).typed_claims


def typed_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug deliveries typed: canonical act type and drug kind."""
    return Extracts(spark, source_dir).typed_drugs


# members -------------------------------------------------------------------


def member_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join year and month, population flags, beneficiary type and age."""
    return Extracts(spark, source_dir).member_flags.select(
        "id_beneficiaire", "annee_imm", "mois_imm", "adherent_actif", "adherent_nvx_actif",
        "adherent_ancien_actif", "adherent_retraite", "adherent_conjoint_survivant",
        "type_benef", "age",
    )


def annualised_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual contribution base from the months contributed."""
    return members.annualised_base(Extracts(spark, source_dir).typed_members).select(
        "id_beneficiaire", "assiette_cotisation", "nombre_mois", "assiette_cotisation_annualisee"
    )


def annualised_base_no_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual contribution base from the join month (no months column)."""
    flagged = Extracts(spark, source_dir).member_flags.drop("nombre_mois")
    return members.annualised_base_from_join_month(flagged).select(
        "id_beneficiaire", "assiette_cotisation", "assiette_cotisation_annualisee"
    )


def repair_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired age, five-year age band and mean age of every member."""
    return members.repair_age(Extracts(spark, source_dir).member_flags).select(
        "id_beneficiaire", "age", "age_corr", "age_q", "age_moy"
    )


def repair_age_dormant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dormant-population age repair: floored mean age of the member's sex."""
    return members.repair_age_dormant(Extracts(spark, source_dir).member_flags).select(
        "id_beneficiaire", "sexe", "age", "age_corr", "age_q"
    )


def repair_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holder bases that are missing or not positive, replaced by a category mean."""
    return members.repair_base(Extracts(spark, source_dir).typed_members).select(
        "id_beneficiaire", "type_adherent", "sexe", "assiette_cotisation", "assiette_corr"
    )


def repair_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown holder or spouse sex inferred from the partner's."""
    return members.repair_sex(Extracts(spark, source_dir).typed_members).select(
        "id_beneficiaire", "id_adherent", "type_beneficiaire", "sexe", "sexe_corr"
    )


def prepared_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed members with every derived column the inputs need."""
    return Extracts(spark, source_dir).prepared_members


# agreements and joins -----------------------------------------------------


def ald_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with an agreement, flagged when valid in the year."""
    return Extracts(spark, source_dir).ald_flag


def members_ald(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared members with their chronic-illness flag (0 without agreement)."""
    return Extracts(spark, source_dir).members_ald.select(
        "id_beneficiaire", "id_adherent", "type_beneficiaire", "sexe", "age_corr", "age_q", "is_ALD"
    )


def _members_flags_join(spark: SparkSession, source_dir: str, how: str) -> DataFrame:
    x = Extracts(spark, source_dir)
    return joins.join_members_flags(x.prepared_members, x.ald_flag, how).select(
        "id_beneficiaire", "sexe", "age_corr", "id_beneficiaire_ald", "is_ALD"
    )


def members_ald_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full join of members and agreement flags, both keys kept."""
    return _members_flags_join(spark, source_dir, "full")


def members_ald_right(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person with an agreement, with member data when known."""
    return _members_flags_join(spark, source_dir, "right")


def unmatched_ald(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with an agreement that the member extract does not know."""
    return Extracts(spark, source_dir).unmatched_ald


def claims_members_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared claim lines with their member's sex, age, band and flag."""
    return Extracts(spark, source_dir).claims_members.select(
        "id_prestation", "id_beneficiaire_c", "code_acte", "type_acte", "prix_unitaire",
        "taux_remboursement", "quantite", "quantite_calcule", "montant_rembourse",
        "montant_engage", "sexe", "age_corr", "age_q", "is_ALD",
    )


def unmatched_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines and persons that the member extract does not know."""
    x = Extracts(spark, source_dir)
    # The cut-off claims hold the same rows as the prepared ones without the
    # rate scan the prepared rates need.
    return joins.unmatched_claims(x.claims_cutoff, x.typed_members.select("id_beneficiaire")).select(
        "n_rows", "n_ids", "n_member_rows", "share"
    )


def drugs_members_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared drug deliveries with their member's sex, age, band and flag."""
    return Extracts(spark, source_dir).drugs_members.select(
        "id_delivrance", "id_beneficiaire_m", "code_medic", "type_acte_m", "prix_unitaire_m",
        "taux_remboursement_m", "quantite_medic", "quantite_calcule", "montant_rembourse_m",
        "sexe", "age_corr", "age_q", "is_ALD",
    )


# claims --------------------------------------------------------------------


def claims_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines cared for, received and settled by the end of the year."""
    return Extracts(spark, source_dir).claims_cutoff


def late_claim_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of the year's lines not yet received, or not yet settled."""
    x = Extracts(spark, source_dir)
    return claim_ops.late_claim_rates(x.typed_claims, x.year)


def claim_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective quantities and 0-1 rates of the cut-off claims."""
    return Extracts(spark, source_dir).prepared_claims.select(
        "id_prestation", "quantite", "coeff", "quantite_calcule", "taux_remboursement"
    )


def prepared_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut-off claims with effective quantities and 0-1 rates."""
    return Extracts(spark, source_dir).prepared_claims


def prepared_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed drug deliveries with effective quantities and 0-1 rates."""
    return Extracts(spark, source_dir).prepared_drugs


def pharmacy_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pharmacy act codes of the prepared claims."""
    return claim_ops.pharmacy_codes(Extracts(spark, source_dir).claims_cutoff)


# consumption ---------------------------------------------------------------

_CELL_COLUMNS = ["is_ALD", "sexe", "age_q", "qt", "qt_amb", "engage"]


def consumption_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-form non-pharmacy consumption per act, price, rate and cell."""
    return Extracts(spark, source_dir).act_cells.select(
        "code_acte", "prix_unitaire", "taux_remboursement", *_CELL_COLUMNS
    )


def consumption_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-pharmacy matrix per act, price and rate with 88 cells."""
    return Extracts(spark, source_dir).act_matrix.drop("montant_rembourse_pre", "__values")


def pharmacy_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pharmacy matrix, one row per reimbursement rate, with 88 cells."""
    return Extracts(spark, source_dir).pharmacy_matrix.drop("montant_rembourse_pre", "__values")


def drug_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug matrix per drug code, price and rate with 88 cells."""
    return Extracts(spark, source_dir).drug_matrix.drop("montant_rembourse_pre", "__values")


def category_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined claim rows in each of the 88 cells."""
    return consumption.exposure_rows(Extracts(spark, source_dir).claim_exposure)


def category_exposure_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member rows in each of the 88 cells."""
    return consumption.exposure_rows(consumption.member_exposure(Extracts(spark, source_dir).members_ald))


def consumption_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-pharmacy consumption per thousand exposed in each cell."""
    x = Extracts(spark, source_dir)
    return consumption.frequency(x.act_matrix, x.claim_exposure)


def pharmacy_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pharmacy consumption per thousand exposed, one row per rate."""
    x = Extracts(spark, source_dir).store_joined("claims")
    return consumption.frequency(x.pharmacy_matrix, x.claim_exposure)


def drug_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug boxes per thousand exposed (drug lines) in each cell."""
    x = Extracts(spark, source_dir).store_joined("drugs")
    return consumption.frequency(x.drug_matrix, x.drug_exposure)


def reconcile_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursed totals before and after the non-pharmacy matrix."""
    return consumption.reconcile(Extracts(spark, source_dir).act_matrix, "prix_unitaire", "taux_remboursement")


def reconcile_pharmacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursed totals before and after the pharmacy matrix."""
    return consumption.reconcile(
        Extracts(spark, source_dir).pharmacy_matrix, "prix_unitaire_moy", "taux_remboursement"
    )


def reconcile_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursed totals before and after the drug matrix."""
    return consumption.reconcile(
        Extracts(spark, source_dir).drug_matrix, "prix_unitaire_m", "taux_remboursement_m"
    )


# actuarial inputs ----------------------------------------------------------


def active_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active contributors by age and sex with their mean annualised salary."""
    return inputs.active_headcount(Extracts(spark, source_dir).prepared_members)


def retired_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retired and invalid holders by age and sex with their mean pension."""
    return inputs.retired_headcount(Extracts(spark, source_dir).prepared_members)


def survivor_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surviving spouses by age and sex with their mean pension."""
    return inputs.survivor_headcount(Extracts(spark, source_dir).prepared_members)


def dormant_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole member base by age and sex."""
    return inputs.dormant_headcount(Extracts(spark, source_dir).prepared_members)


def new_actives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members who joined as active contributors in the year, aged 18-65."""
    return inputs.new_actives(Extracts(spark, source_dir).prepared_members)


def activity_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean share of the year worked by former actives, by age and sex."""
    return inputs.activity_density(Extracts(spark, source_dir).prepared_members)


def child_sex_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of boys among children by age."""
    return inputs.child_sex_ratio(Extracts(spark, source_dir).prepared_members)


def ald_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chronic-illness prevalence by age and sex."""
    x = Extracts(spark, source_dir)
    return inputs.ald_prevalence(x.members_ald, x.unmatched_ald)


def base_distribution_actives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active bases around their cell mean, in 5 % buckets, per sex."""
    return inputs.base_distribution_actives(Extracts(spark, source_dir).prepared_members)


def base_distribution_pensioners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pensions around their cell mean, in 5 % buckets, per sex."""
    return inputs.base_distribution_pensioners(Extracts(spark, source_dir).prepared_members)


def population_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each input population and those with unknown age or sex."""
    return inputs.population_missing(Extracts(spark, source_dir).prepared_members)


# layouts -------------------------------------------------------------------

ACTIVE_LAYOUT = {"effectifs_actifs_cotisants": "eff", "salaire_moyen": "salaire_moy"}


def densify_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active headcount laid out by age 0..110 with columns per sex."""
    return layout.densify_by_sex(active_headcount(spark, source_dir), ACTIVE_LAYOUT)


def densify_no_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child sex ratio laid out by age 0..110."""
    return layout.densify_no_sex(child_sex_ratio(spark, source_dir), ["taux_masc"])


# data quality ----------------------------------------------------------------



def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the four typed extracts."""
    x = Extracts(spark, source_dir)
    tables = {
        "affilies": x.typed_members,
        "accords_ald": x.typed_agreements,
        "prestations": x.typed_claims,
        "delivrances": x.typed_drugs,
    }
    out = None
    for name, df in tables.items():
        part = quality.missing_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def variable_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every typed member column and of the age."""
    flagged = Extracts(spark, source_dir).member_flags
    return quality.variable_profile(flagged, [*S.MEMBERS_RAW.fieldNames(), "age"])


def variable_profile_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age, base and sex profiled before and after their repair."""
    flagged = Extracts(spark, source_dir).member_flags
    repaired = members.repair_sex(members.repair_base(members.repair_age(flagged)))
    return quality.profile_before_after(
        repaired,
        {
            "age": ("age", "age_corr"),
            "assiette_cotisation": ("assiette_cotisation", "assiette_corr"),
            "sexe": ("sexe", "sexe_corr"),
        },
    )


def describe_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contribution base described per member category."""
    return quality.describe_by_category(Extracts(spark, source_dir).typed_members)


def missing_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing birth dates, sexes and bases per member category."""
    return quality.missing_by_category(
        Extracts(spark, source_dir).typed_members, ["dnaissance", "sexe", "assiette_cotisation"]
    )


def age_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of implausible ages per rule."""
    return quality.age_outliers(Extracts(spark, source_dir).member_flags)


def base_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy holders with a zero or negative base."""
    return quality.base_outliers(Extracts(spark, source_dir).typed_members)


def sex_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households with a holder and a spouse of unknown sex."""
    return quality.sex_outliers(Extracts(spark, source_dir).typed_members)


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut-off claim lines with a negative or missing committed amount."""
    return quality.amount_outliers(Extracts(spark, source_dir).claims_cutoff)


def clean_positive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and non-positive values of the numeric claim columns."""
    return quality.clean_positive_report(Extracts(spark, source_dir).typed_claims)


def date_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every date column of the raw extracts checked against its pattern."""
    out = None
    for table, cols in S.DATE_COLUMNS.items():
        part = quality.date_format_check(extracts.read_extract(spark, source_dir, table), table, cols)
        out = part if out is None else out.unionByName(part)
    return out


# categories ------------------------------------------------------------------


def act_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and persons per act code."""
    return categories.act_code_counts(Extracts(spark, source_dir).typed_claims)


def unassigned_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Act types outside the vocabulary, with their lines."""
    return categories.unassigned_values(Extracts(spark, source_dir).typed_claims, "type_acte", S.TYPES_ACTE)


def redistribute_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unassigned act types spread over the assigned ones, with counts."""
    spread = categories.redistribute(
        Extracts(spark, source_dir).typed_claims, "type_acte", S.TYPES_ACTE, "id_prestation"
    )
    return categories.redistribution_counts(spread, "type_acte")


RECODED_COLUMNS = {
    "affilies": {"type_adherent": S.TYPE_ADHERENT, "type_beneficiaire": S.TYPE_BENEFICIAIRE, "sexe": None},
    "prestations": {"type_acte": S.TYPES_ACTE, "secteur_de_soins": S.SECTEURS},
    "delivrances": {"type_acte_m": S.TYPES_ACTE, "type_medicament": S.TYPES_MEDICAMENT},
}


def recode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings of the category columns with their canonical values."""
    out = None
    for table, cols in RECODED_COLUMNS.items():
        raw = extracts.read_extract(spark, source_dir, table)
        for col, vocab in cols.items():
            part = categories.spelling_report(raw, col, vocab)
            out = part if out is None else out.unionByName(part)
    return out


# input and output ------------------------------------------------------------


def preview_rows(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` typed member rows in a stable order (by id, then by
    every other column, nulls first): a distributed top-n, no full sort."""
    typed = Extracts(spark, source_dir).typed_members
    return typed.orderBy(*[F.col(c).asc_nulls_first() for c in typed.columns]).limit(n)


def member_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current typed row per member, re-sends merged."""
    return members.current_members(Extracts(spark, source_dir).typed_members)
