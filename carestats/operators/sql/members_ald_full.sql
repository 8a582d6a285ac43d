-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag
-- Full join of members and flags.
SELECT p.id_beneficiaire, p.sexe, p.age_corr, a.id_beneficiaire_ald, a.is_ALD
FROM prepared_members p FULL JOIN ald_flag a ON p.id_beneficiaire = a.id_beneficiaire_ald
