-- uses: typed_claims
-- Lines and persons per act code.
SELECT code_acte, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id_beneficiaire_c) AS BIGINT) AS n_beneficiaries FROM typed_claims GROUP BY code_acte
