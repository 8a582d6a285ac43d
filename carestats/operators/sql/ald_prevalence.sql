-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, unmatched_ald
-- Chronic-illness prevalence by age and sex, unmatched agreement holders spread pro rata.
WITH g AS (SELECT age_corr AS age, sexe, count(*) FILTER (WHERE is_ALD = 1) AS n1, count(*) FILTER (WHERE is_ALD = 0) AS N_NALD
           FROM members_flagged_ald WHERE age_corr IS NOT NULL AND sexe IS NOT NULL GROUP BY ALL),
a AS (SELECT age, sexe, CAST(n1 + coalesce(n_unmatched * n1 / nullif(n_right, 0), 0) AS DOUBLE) AS N_ALD, CAST(N_NALD AS BIGINT) AS N_NALD
      FROM g, unmatched_ald)
SELECT age, sexe, N_ALD, N_NALD, N_ALD / (N_ALD + N_NALD) AS taux_prevalence_ALD, 1 - N_ALD / (N_ALD + N_NALD) AS taux_nonALD_nvx_entrants FROM a
