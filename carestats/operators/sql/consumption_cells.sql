-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_claims, claims_cutoff, prepared_claims, claims_with_members
-- Long-form non-pharmacy consumption per act, price, rate and demographic cell.
SELECT code_acte, prix_unitaire, taux_remboursement, is_ALD, sexe, age_q,
  CAST(sum(quantite_calcule) AS BIGINT) AS qt,
  CAST(sum(CASE WHEN type_acte = 'Ambulatoire' THEN quantite_calcule ELSE 0 END) AS BIGINT) AS qt_amb,
  sum(montant_engage) AS engage
FROM claims_with_members
WHERE sexe IS NOT NULL AND prix_unitaire > 0 AND quantite > 0 AND taux_remboursement > 0
  AND substr(code_acte, 1, 2) NOT IN ('ph', 'Ph', 'PH')
GROUP BY ALL
