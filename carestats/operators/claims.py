"""Claim and drug-delivery operators: year-end cut-off, late-claim rates,
effective quantities, rates on a 0-1 scale and pharmacy codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats.operators.typed import CLAIM_DATES

# Claim stages that must be reached by the end of the year, in order.
CUTOFF_STAGES = ("date_debut_soin", "date_reception", "date_liquidation")


def _year_col(date_col: str) -> str:
    return f"annee_{date_col}"


def with_claim_years(claims: DataFrame) -> DataFrame:
    return claims.withColumns({_year_col(c): F.year(c) for c in CLAIM_DATES if c in claims.columns})


def _reached(stage: str, year: int) -> Column:
    # The year is named once: a filter moved before the typing would parse the date for every mention.
    return F.coalesce(F.year(stage) <= year, F.lit(False))


def reached_by(claims: DataFrame, year: int) -> Column:
    """Whether a claim line was cared for, received and settled by the end of ``year``.

    Stages absent from the frame are skipped, so the chain runs from the last stage that exists.
    """
    kept = F.lit(True)
    for stage in CUTOFF_STAGES:
        if stage in claims.columns:
            kept = kept & _reached(stage, year)
    return kept


def claims_cutoff(typed: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Claim lines cared for, received and settled by the end of ``year``.

    Adds ``annee_<date>`` for the four dates; the payment date plays no part.
    """
    return with_claim_years(typed.filter(reached_by(typed, year)))


def current_lines(typed: DataFrame) -> DataFrame:
    """One row per claim line (``id_prestation``): the version settled last.

    A missing settlement date counts as earliest; between versions settled on one day the
    greatest row is taken, column by column with nulls least, so repeated rows and their order
    change nothing. A line's few versions are compared by an aggregate, never listed.

    Versions are brought together first: summing up each input file before that would sort all of
    its lines in memory, and hardly shorten it.
    """
    columns = [c for c in typed.columns if c != "id_prestation"]
    settled = F.coalesce("date_liquidation", F.lit("0001-01-01").cast("date")).alias("settled")
    latest = typed.repartition("id_prestation").groupBy("id_prestation").agg(F.max(F.struct(settled, *columns)).alias("version"))
    return latest.select("id_prestation", *[F.col(f"version.{c}").alias(c) for c in columns])


def emptied_after(typed: DataFrame, year: int) -> DataFrame:
    """Typed claim lines; those settled after ``year`` keep only their id and settlement date.

    No cut-off at ``year`` keeps such a version, but it replaces the earlier ones of its line. So
    ``current_lines`` must see it before the cut-off, though none of its other values.
    """
    late = F.coalesce(F.year("date_liquidation") > year, F.lit(False))
    carried = ("id_prestation", "date_liquidation")
    return typed.select(*[c if c in carried else F.when(~late, F.col(c)).alias(c) for c in typed.columns])


def raw_cutoff_prefilter(raw: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Filter raw claim lines with a test the parquet reader can apply to its
    row-group statistics: every stage date, as yyyyMMdd text, is below the
    text of the next year.

    It keeps every line ``claims_cutoff`` keeps (a valid date of ``year`` or
    before sorts below it, blanks before the digits too), so it only skips
    data early; the exact cut-off still runs after typing.
    """
    bound = str(year + 1)
    cond = None
    for stage in CUTOFF_STAGES:
        if stage in raw.columns:
            c = F.col(stage) < F.lit(bound)
            cond = c if cond is None else cond & c
    return raw.filter(cond) if cond is not None else raw


def late_claim_counts(typed: DataFrame, year: int = INVENTORY_YEAR) -> dict[str, Column]:
    """Aggregates over typed lines from which ``late_shares`` derives the rates."""
    # A missing stage column is skipped: each count chains from the last
    # stage that exists, so a missing reception date gives no negative rate.
    care = _reached("date_debut_soin", year)
    recep = care & _reached("date_reception", year) if "date_reception" in typed.columns else care
    liq = recep & _reached("date_liquidation", year) if "date_liquidation" in typed.columns else recep
    return {"Base_initiale": F.count(F.lit(1)), "n_care": F.count_if(care), "n_recep": F.count_if(recep), "n_liq": F.count_if(liq)}


def late_shares(counts: DataFrame) -> DataFrame:
    """The row of ``late_claim_counts`` as shares of the lines cared for."""
    n_care = F.col("n_care")

    def share(diff: Column) -> Column:
        return F.when(n_care == 0, diff.cast("double")).otherwise(diff / n_care)

    return counts.select(
        "Base_initiale",
        n_care.alias("Sinistres_annee"),
        share(n_care - F.col("n_recep")).alias("Nb_tardifs"),
        share(F.col("n_recep") - F.col("n_liq")).alias("Nb_tardifs_liquidation"),
    )


def late_claim_rates(typed: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """One row: lines of the year not yet received, and received but not yet
    settled, as shares of the lines cared for in the year (one pass)."""
    return late_shares(typed.agg(*[count.alias(name) for name, count in late_claim_counts(typed, year).items()]))


def rates_on_unit_scale(df: DataFrame, rate_col: str, scale: str | None = None) -> DataFrame:
    """Put a reimbursement rate on a 0-1 scale.

    With ``scale=None`` the table decides: when the mean of the non-null rates
    is above 1 they are percentages and are divided by 100 (the mean is a
    one-row aggregate broadcast to every row). ``scale='percent'`` or
    ``'fraction'`` skips that scan. Rates above 1 then become 1.
    """
    rate = F.col(rate_col)
    if scale == "percent":
        unit = rate / 100
        out = df.withColumn(rate_col, unit)
    elif scale == "fraction":
        out = df
    elif scale is None:
        mean = df.agg(F.avg(rate).alias("__mean_rate"))
        out = (
            df.crossJoin(F.broadcast(mean))  # one row
            .withColumn(rate_col, F.when(F.col("__mean_rate") > 1, rate / 100).otherwise(rate))
            .drop("__mean_rate")
        )
    else:
        raise ValueError(f"unknown rate scale {scale!r}")
    capped = F.col(rate_col)
    return out.withColumn(rate_col, F.when(capped > 1, F.lit(1.0)).otherwise(capped))


def effective_quantity(claims: DataFrame) -> DataFrame:
    """``quantite_calcule``: quantity x multiplier, the quantity alone when
    the multiplier is missing (or the column absent)."""
    q = F.col("quantite")
    coeff = F.col("coeff") if "coeff" in claims.columns else F.lit(None).cast("int")
    return claims.withColumn("quantite_calcule", F.when(coeff.isNotNull(), F.try_multiply(q, coeff)).otherwise(q))


def claim_measures(cutoff: DataFrame, rate_scale: str | None = None) -> DataFrame:
    """Effective quantity and the rate on a 0-1 scale."""
    return rates_on_unit_scale(effective_quantity(cutoff), "taux_remboursement", rate_scale)


def prepare_claims(typed: DataFrame, year: int = INVENTORY_YEAR, rate_scale: str | None = None) -> DataFrame:
    """Cut-off claims with effective quantities and 0-1 rates."""
    return claim_measures(claims_cutoff(typed, year), rate_scale)


def prepare_drugs(typed: DataFrame, rate_scale: str | None = None) -> DataFrame:
    """Drug deliveries with effective quantities (boxes) and 0-1 rates."""
    with_q = typed.withColumn("quantite_calcule", F.col("quantite_medic"))
    return rates_on_unit_scale(with_q, "taux_remboursement_m", rate_scale)


def is_pharmacy(code: Column) -> Column:
    """Pharmacy act codes start with ph, Ph or PH (not pH)."""
    return F.substring(code, 1, 2).isin("ph", "Ph", "PH")


def pharmacy_codes(claims: DataFrame) -> DataFrame:
    """Distinct pharmacy act codes, compared as stored (distributed distinct)."""
    return claims.select("code_acte").filter(is_pharmacy(F.col("code_acte"))).distinct()
