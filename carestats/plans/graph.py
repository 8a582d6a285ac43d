"""The lazy graph of prepared frames of one set of extracts.

Each property builds a DataFrame plan on first use and returns the same plan
afterwards, so a query that needs members, flags and claims shares one plan
for each. Spark reads a file footer per extract to see its columns; nothing
else runs here, unless a plan asks for the joined lines to be stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats.operators import agreements, claims, consumption, joins, members, typed
from carestats.plans.counted import write_counted
from carestats.session import new_run_dir
from carestats.sources import extracts


class Extracts:
    """Typed and prepared frames of the four extracts in ``source_dir``."""

    def __init__(
        self, spark: SparkSession, source_dir: str, year: int = INVENTORY_YEAR, raw: dict[str, DataFrame] | None = None
    ):
        """``raw`` gives extracts that were read elsewhere, by name; the others come from ``source_dir``."""
        self.spark = spark
        self.source_dir = source_dir
        self.year = year
        self._raw = raw or {}

    def raw(self, name: str) -> DataFrame:
        return self._raw[name] if name in self._raw else extracts.read_extract(self.spark, self.source_dir, name)

    # typed extracts
    @cached_property
    def typed_members(self) -> DataFrame:
        return typed.typed_members(self.raw("affilies"))

    @cached_property
    def typed_agreements(self) -> DataFrame:
        return typed.typed_agreements(self.raw("accords_ald"))

    @cached_property
    def typed_claims(self) -> DataFrame:
        return typed.typed_claims(self.raw("prestations"))

    @cached_property
    def typed_drugs(self) -> DataFrame:
        return typed.typed_drugs(self.raw("delivrances"))

    # members
    @cached_property
    def member_flags(self) -> DataFrame:
        return members.member_flags(self.typed_members, self.year)

    @cached_property
    def prepared_members(self) -> DataFrame:
        return members.prepare_members(self.typed_members, self.year)

    @cached_property
    def ald_flag(self) -> DataFrame:
        return agreements.ald_flag(self.typed_agreements, self.year)

    @cached_property
    def members_ald(self) -> DataFrame:
        return joins.members_ald(self.prepared_members, self.ald_flag)

    @cached_property
    def unmatched_ald(self) -> DataFrame:
        return joins.unmatched_ald(self.typed_members, self.ald_flag)

    # claims and drugs
    @cached_property
    def claims_cutoff(self) -> DataFrame:
        raw = claims.raw_cutoff_prefilter(self.raw("prestations"), self.year)
        return claims.claims_cutoff(typed.typed_claims(raw), self.year)

    @cached_property
    def prepared_claims(self) -> DataFrame:
        return claims.claim_measures(self.claims_cutoff)

    @cached_property
    def prepared_drugs(self) -> DataFrame:
        return claims.prepare_drugs(self.typed_drugs)

    @cached_property
    def claims_members(self) -> DataFrame:
        return joins.attach_members(self.prepared_claims, self.members_ald, "id_beneficiaire_c")

    @cached_property
    def drugs_members(self) -> DataFrame:
        return joins.attach_members(self.prepared_drugs, self.members_ald, "id_beneficiaire_m")

    # consumption: lines joined to members and summed per cell
    @cached_property
    def claim_lines(self) -> DataFrame:
        """Measures of the cut-off claims; the rate unit is applied after the join."""
        lines = claims.effective_quantity(self.claims_cutoff)
        return consumption.line_measures(lines, consumption.CLAIM_LINES, default_ambulatory_share=0.8)

    @cached_property
    def drug_lines(self) -> DataFrame:
        lines = self.typed_drugs.withColumn("quantite_calcule", self.typed_drugs["quantite_medic"])
        return consumption.line_measures(lines, consumption.DRUG_LINES)

    @cached_property
    def claims_joined(self) -> DataFrame:
        return consumption.with_members(self.claim_lines, self.members_ald, consumption.CLAIM_LINES)

    @cached_property
    def drugs_joined(self) -> DataFrame:
        return consumption.with_members(self.drug_lines, self.members_ald, consumption.DRUG_LINES)

    @cached_property
    def claims_mean_rate(self) -> DataFrame:
        return consumption.mean_rate(self.claim_lines, consumption.CLAIM_LINES)

    @cached_property
    def drugs_mean_rate(self) -> DataFrame:
        return consumption.mean_rate(self.drug_lines, consumption.DRUG_LINES)

    def store_joined(self, kind: str, run_dir: str | None = None) -> Extracts:
        """Join the lines of ``kind`` (claims or drugs) to the members now, and write the few sums.

        Matrix, exposures and rate unit then start from them, and the lines are read once.
        """
        lines, cols = (self.claim_lines, consumption.CLAIM_LINES) if kind == "claims" else (self.drug_lines, consumption.DRUG_LINES)
        path = f"{run_dir or new_run_dir(self.spark, 'joined_lines')}/joined_{kind}"
        joined, mean = write_counted(
            lines, path, {"__mean_rate": F.avg(cols.rate)}, lambda rows: consumption.with_members(rows, self.members_ald, cols)
        )
        setattr(self, f"{kind}_joined", joined)
        setattr(self, f"{kind}_mean_rate", mean)
        return self

    def _kept(self, kind: str, pharmacy: bool | None) -> DataFrame:
        joined, mean, cols = (
            (self.claims_joined, self.claims_mean_rate, consumption.CLAIM_LINES)
            if kind == "claims"
            else (self.drugs_joined, self.drugs_mean_rate, consumption.DRUG_LINES)
        )
        return consumption.kept_lines(joined, mean, cols, pharmacy)

    @cached_property
    def act_cells(self) -> DataFrame:
        return consumption.consumption_cells(self._kept("claims", False), consumption.CLAIM_LINES)

    @cached_property
    def act_matrix(self) -> DataFrame:
        return consumption.consumption_matrix(self._kept("claims", False), consumption.CLAIM_LINES)

    @cached_property
    def pharmacy_matrix(self) -> DataFrame:
        return consumption.pharmacy_matrix(self._kept("claims", True))

    @cached_property
    def drug_matrix(self) -> DataFrame:
        return consumption.consumption_matrix(self._kept("drugs", None), consumption.DRUG_LINES)

    @cached_property
    def claim_exposure(self) -> DataFrame:
        """One row of 88 exposures: joined claim rows per cell."""
        return consumption.line_exposure(self.claims_joined)

    @cached_property
    def drug_exposure(self) -> DataFrame:
        return consumption.line_exposure(self.drugs_joined)
