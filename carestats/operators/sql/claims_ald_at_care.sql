-- uses: typed_claims, claims_cutoff, prepared_claims, typed_agreements, ald_flag
-- Claim lines flagged by the agreements that cover the day of care.
WITH numbered AS (SELECT row_number() OVER () AS line, * FROM prepared_claims),
covering AS (
  SELECT n.line, coalesce(list_sort(list(DISTINCT a.code_ald_alc) FILTER (a.code_ald_alc IS NOT NULL)), []) AS codes
  FROM numbered n JOIN typed_agreements a ON a.id_beneficiaire_ald = n.id_beneficiaire_c
    AND n.date_debut_soin BETWEEN a.date_debut_accord_ald AND a.date_fin_accord_ald
  GROUP BY n.line)
SELECT n.id_prestation, n.id_beneficiaire_c, n.date_debut_soin, n.code_acte, n.montant_rembourse, coalesce(f.is_ALD, 0) AS is_ALD,
  CASE WHEN c.line IS NULL THEN 0 ELSE 1 END AS is_ALD_soin, coalesce(c.codes, []) AS codes_ald
FROM numbered n LEFT JOIN covering c ON c.line = n.line LEFT JOIN ald_flag f ON f.id_beneficiaire_ald = n.id_beneficiaire_c
