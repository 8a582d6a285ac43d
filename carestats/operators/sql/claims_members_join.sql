-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_claims, claims_cutoff, prepared_claims, claims_with_members
-- Claim lines with member columns.
SELECT id_prestation, id_beneficiaire_c, code_acte, type_acte, prix_unitaire, taux_remboursement, quantite,
  CAST(quantite_calcule AS INTEGER) AS quantite_calcule, montant_rembourse, montant_engage, sexe, age_corr, age_q, is_ALD
FROM claims_with_members
