-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald
-- Members with their flag.
SELECT id_beneficiaire, id_adherent, type_beneficiaire, sexe, age_corr, age_q, is_ALD FROM members_flagged_ald
