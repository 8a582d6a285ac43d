-- uses: typed_claims
-- Missing and non-positive values of the numeric claim columns.
WITH c AS (
  SELECT 'coeff' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coeff IS NULL) AS n_missing, count(*) FILTER (WHERE coeff <= 0) AS n_nonpositive FROM typed_claims
  UNION ALL SELECT 'quantite' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE quantite IS NULL) AS n_missing, count(*) FILTER (WHERE quantite <= 0) AS n_nonpositive FROM typed_claims
  UNION ALL SELECT 'prix_unitaire' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE prix_unitaire IS NULL) AS n_missing, count(*) FILTER (WHERE prix_unitaire <= 0) AS n_nonpositive FROM typed_claims
  UNION ALL SELECT 'taux_remboursement' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE taux_remboursement IS NULL) AS n_missing, count(*) FILTER (WHERE taux_remboursement <= 0) AS n_nonpositive FROM typed_claims
  UNION ALL SELECT 'montant_rembourse' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE montant_rembourse IS NULL) AS n_missing, count(*) FILTER (WHERE montant_rembourse <= 0) AS n_nonpositive FROM typed_claims
  UNION ALL SELECT 'montant_engage' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE montant_engage IS NULL) AS n_missing, count(*) FILTER (WHERE montant_engage <= 0) AS n_nonpositive FROM typed_claims)
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_missing AS BIGINT) AS n_missing,
  CAST(n_nonpositive AS BIGINT) AS n_nonpositive, CAST(n_rows - n_missing - n_nonpositive AS BIGINT) AS n_kept FROM c
