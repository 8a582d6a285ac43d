-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_drugs, prepared_drugs, drugs_with_members
-- Reimbursed total of the kept drug lines versus price x rate x quantity of the matrix, and the quantity split.
WITH k AS (SELECT * FROM drugs_with_members WHERE sexe IS NOT NULL AND prix_unitaire_m > 0 AND quantite_medic > 0 AND taux_remboursement_m > 0),
m AS (SELECT code_medic, prix_unitaire_m, taux_remboursement_m, sum(quantite_calcule) AS qt,
        sum(quantite_calcule) FILTER (WHERE is_ALD IN (0, 1) AND sexe IN ('M', 'F') AND age_q BETWEEN 1 AND 22) AS qc
      FROM k GROUP BY ALL)
SELECT (SELECT sum(montant_rembourse_m) FROM k) AS montant_rembourse_pre,
  sum(prix_unitaire_m * taux_remboursement_m * qt) AS montant_rembourse_post,
  CAST(sum(qt) AS BIGINT) AS qt_totale, CAST(sum(coalesce(qc, 0)) AS BIGINT) AS qt_cells, CAST(sum(qt - coalesce(qc, 0)) AS BIGINT) AS qt_unallocated
FROM m
