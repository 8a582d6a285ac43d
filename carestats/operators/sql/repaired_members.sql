-- uses: typed_members, flagged_members
-- Members with the repaired age: bounds or mean plausible ages of three category levels.
WITH w AS (
  SELECT *,
    avg(CASE WHEN age > 0 AND age < 110 THEN age END) OVER (PARTITION BY type_adherent, type_beneficiaire, sexe) AS m0,
    avg(CASE WHEN age > 0 AND age < 110 THEN age END) OVER (PARTITION BY type_adherent, sexe) AS m1,
    avg(CASE WHEN age > 0 AND age < 110 THEN age END) OVER (PARTITION BY sexe) AS m2,
    avg(age) OVER () AS age_moy
  FROM flagged_members),
c AS (
  SELECT *, CAST(CASE WHEN age < 15 AND type_benef = 'Actif' THEN 15
       WHEN age > 70 AND type_benef = 'Actif' THEN m0
       WHEN age < 16 AND type_benef = 'Veuf' THEN 16
       WHEN age >= 110 THEN m0
       WHEN age IS NULL OR age < 0 THEN coalesce(m0, m1, m2)
       ELSE age END AS DOUBLE) AS age_corr
  FROM w)
SELECT * EXCLUDE (m0, m1, m2), CAST(floor(age_corr / 5) + 1 AS BIGINT) AS age_q FROM c
