-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag
-- Prepared members with their chronic-illness flag, 0 without agreement.
SELECT p.*, coalesce(a.is_ALD, 0) AS is_ALD FROM prepared_members p LEFT JOIN ald_flag a ON p.id_beneficiaire = a.id_beneficiaire_ald
