-- uses: typed_members, flagged_members, repaired_members, prepared_members, active_headcount, ages
-- Active headcount laid out by age with columns per sex, zeros where an (age, sex) has no row.
WITH axis AS (SELECT age FROM ages UNION SELECT age FROM active_headcount),
w AS (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hm, max(CASE WHEN sexe = 'F' THEN 1 END) AS hf,
        max(CASE WHEN sexe = 'M' THEN effectifs_actifs_cotisants END) AS em, max(CASE WHEN sexe = 'F' THEN effectifs_actifs_cotisants END) AS ef,
        max(CASE WHEN sexe = 'M' THEN salaire_moyen END) AS sm, max(CASE WHEN sexe = 'F' THEN salaire_moyen END) AS sf
      FROM active_headcount GROUP BY age)
SELECT a.age,
  CASE WHEN w.hm IS NULL THEN CAST(0 AS DOUBLE) ELSE w.em END AS eff_H,
  CASE WHEN w.hf IS NULL THEN CAST(0 AS DOUBLE) ELSE w.ef END AS eff_F,
  CASE WHEN w.hm IS NULL THEN CAST(0 AS DOUBLE) ELSE w.sm END AS salaire_moy_H,
  CASE WHEN w.hf IS NULL THEN CAST(0 AS DOUBLE) ELSE w.sf END AS salaire_moy_F
FROM axis a LEFT JOIN w ON a.age = w.age
