-- uses: typed_members, flagged_members, repaired_members, prepared_members, child_sex_ratio, ages
-- Child sex ratio laid out by age, 0 for a missing age.
WITH axis AS (SELECT age FROM ages UNION SELECT age FROM child_sex_ratio)
SELECT a.age, CASE WHEN r.age IS NULL THEN CAST(0 AS DOUBLE) ELSE r.taux_masc END AS taux_masc
FROM axis a LEFT JOIN child_sex_ratio r ON a.age = r.age
