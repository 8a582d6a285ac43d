-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, typed_claims, claims_cutoff, prepared_claims, claims_with_members, cells
-- Joined claim rows per demographic cell.
SELECT c.cell, c.is_ALD, c.sexe, c.age_q, CAST(count(j.sexe) AS BIGINT) AS n
FROM cells c LEFT JOIN claims_with_members j ON j.is_ALD = c.is_ALD AND j.sexe = c.sexe AND j.age_q = c.age_q
GROUP BY ALL
