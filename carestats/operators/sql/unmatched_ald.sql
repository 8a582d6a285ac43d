-- uses: typed_agreements, ald_flag
-- Persons with an agreement unknown to the member extract.
SELECT CAST(count(*) FILTER (WHERE id_beneficiaire_ald NOT IN (SELECT id_beneficiaire FROM affilies)) AS BIGINT) AS n_unmatched,
  CAST(count(*) AS BIGINT) AS n_right,
  count(*) FILTER (WHERE id_beneficiaire_ald NOT IN (SELECT id_beneficiaire FROM affilies)) / count(*) AS share
FROM ald_flag
