-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, unmatched_ald, ages, activity_density, child_sex_ratio, ald_prevalence
-- Work density per sex, child masculinity rate and prevalence per sex on one age axis, 0 where a part has no row.
WITH axis AS (SELECT age FROM ages UNION SELECT age FROM activity_density UNION SELECT age FROM child_sex_ratio UNION SELECT age FROM ald_prevalence),
d AS (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF,
        max(CASE WHEN sexe = 'M' THEN densite_travail END) AS vM, max(CASE WHEN sexe = 'F' THEN densite_travail END) AS vF
      FROM activity_density GROUP BY age),
p AS (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF,
        max(CASE WHEN sexe = 'M' THEN taux_prevalence_ALD END) AS vM, max(CASE WHEN sexe = 'F' THEN taux_prevalence_ALD END) AS vF
      FROM ald_prevalence GROUP BY age)
SELECT a.age,
  CASE WHEN d.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE d.vM END AS densite_travail_H,
  CASE WHEN d.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE d.vF END AS densite_travail_F,
  CASE WHEN r.age IS NULL THEN CAST(0 AS DOUBLE) ELSE r.taux_masc END AS taux_masc,
  CASE WHEN p.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE p.vM END AS taux_prevalence_ALD_H,
  CASE WHEN p.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE p.vF END AS taux_prevalence_ALD_F
FROM axis a LEFT JOIN d ON a.age = d.age LEFT JOIN child_sex_ratio r ON a.age = r.age LEFT JOIN p ON a.age = p.age
