-- uses: typed_members, flagged_members, repaired_members
-- Repaired age, age band and mean age.
SELECT id_beneficiaire, age, age_corr, age_q, age_moy FROM repaired_members
