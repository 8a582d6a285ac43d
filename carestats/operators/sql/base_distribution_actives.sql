-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- Active bases around their cell mean in 5 % buckets.
WITH pop AS (SELECT age_corr AS age, sexe, assiette_cotisation AS b FROM prepared_members
             WHERE (adherent_actif = 1) AND age_corr IS NOT NULL AND sexe IS NOT NULL),
w AS (SELECT *, avg(b) OVER (PARTITION BY age, sexe) AS mc FROM pop),
r AS (SELECT CAST(least(300, 5 * round(round(100 * b / nullif(mc, 0)) / 5)) AS DOUBLE) AS r, sexe FROM w),
r2 AS (SELECT coalesce(r, CAST(300 AS DOUBLE)) AS r, sexe FROM r),
g AS (SELECT r, sexe, count(*) AS c FROM r2 GROUP BY r, sexe)
SELECT r AS r_assiette, sexe, c / sum(c) OVER (PARTITION BY sexe) AS share FROM g
