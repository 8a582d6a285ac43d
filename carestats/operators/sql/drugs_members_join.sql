-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_drugs, prepared_drugs, drugs_with_members
-- Drug deliveries with member columns.
SELECT id_delivrance, id_beneficiaire_m, code_medic, type_acte_m, prix_unitaire_m, taux_remboursement_m, quantite_medic,
  quantite_calcule, montant_rembourse_m, sexe, age_corr, age_q, is_ALD
FROM drugs_with_members
