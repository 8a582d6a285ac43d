-- uses: typed_claims, claims_cutoff, prepared_claims
-- Claim lines and persons unknown to the member extract.
WITH u AS (SELECT * FROM prepared_claims WHERE id_beneficiaire_c NOT IN (SELECT id_beneficiaire FROM affilies))
SELECT CAST((SELECT count(*) FROM u) AS BIGINT) AS n_rows,
  CAST((SELECT count(DISTINCT id_beneficiaire_c) FROM u) AS BIGINT) AS n_ids,
  CAST((SELECT count(*) FROM affilies) AS BIGINT) AS n_member_rows,
  (SELECT count(DISTINCT id_beneficiaire_c) FROM u) / (SELECT count(*) FROM affilies) AS share
