-- uses: typed_members, flagged_members
-- Dormant age repair: floored mean age of the sex, overall mean for unknown sex.
WITH w AS (SELECT *, avg(age) OVER (PARTITION BY sexe) AS ms, avg(age) OVER () AS age_moy FROM flagged_members),
c AS (SELECT *, CAST(CASE WHEN sexe IS NOT NULL THEN floor(ms) ELSE age_moy END AS DOUBLE) AS age_corr FROM w)
SELECT id_beneficiaire, sexe, age, age_corr, CAST(floor(age_corr / 5) + 1 AS BIGINT) AS age_q FROM c
