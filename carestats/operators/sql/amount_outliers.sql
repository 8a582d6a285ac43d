-- uses: typed_claims, claims_cutoff
-- Cut-off lines with a negative or missing committed amount.
SELECT CAST(count(*) FILTER (WHERE montant_engage < 0) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE montant_engage IS NULL) AS BIGINT) AS n_null FROM claims_cutoff
