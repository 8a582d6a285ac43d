-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_claims, claims_cutoff, prepared_claims
-- Prepared claims left-joined to members with their flag.
SELECT c.*, m.sexe, m.age_corr, m.age_q, m.is_ALD
FROM prepared_claims c LEFT JOIN members_flagged_ald m ON c.id_beneficiaire_c = m.id_beneficiaire
