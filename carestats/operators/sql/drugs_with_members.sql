-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_drugs, prepared_drugs
-- Prepared drug deliveries left-joined to members with their flag.
SELECT d.*, m.sexe, m.age_corr, m.age_q, m.is_ALD
FROM prepared_drugs d LEFT JOIN members_flagged_ald m ON d.id_beneficiaire_m = m.id_beneficiaire
