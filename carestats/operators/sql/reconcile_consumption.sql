-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_claims, claims_cutoff, prepared_claims, claims_with_members
-- Reimbursed total of the kept non-pharmacy lines versus price x rate x quantity of the matrix, and the quantity split.
WITH k AS (SELECT * FROM claims_with_members WHERE sexe IS NOT NULL AND prix_unitaire > 0 AND quantite > 0 AND taux_remboursement > 0
           AND substr(code_acte, 1, 2) NOT IN ('ph', 'Ph', 'PH')),
m AS (SELECT code_acte, prix_unitaire, taux_remboursement, sum(quantite_calcule) AS qt,
        sum(quantite_calcule) FILTER (WHERE is_ALD IN (0, 1) AND sexe IN ('M', 'F') AND age_q BETWEEN 1 AND 22) AS qc
      FROM k GROUP BY ALL)
SELECT (SELECT sum(montant_rembourse) FROM k) AS montant_rembourse_pre,
  sum(prix_unitaire * taux_remboursement * qt) AS montant_rembourse_post,
  CAST(sum(qt) AS BIGINT) AS qt_totale, CAST(sum(coalesce(qc, 0)) AS BIGINT) AS qt_cells, CAST(sum(qt - coalesce(qc, 0)) AS BIGINT) AS qt_unallocated
FROM m
