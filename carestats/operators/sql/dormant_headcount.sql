-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- Whole member base by age and sex.
WITH pop AS (SELECT * FROM prepared_members WHERE true),
g AS (SELECT age_corr AS age, sexe, count(*) AS n FROM pop GROUP BY ALL),
t AS (SELECT sum(n) FILTER (WHERE age IS NOT NULL AND sexe IS NOT NULL) AS tot,
             coalesce(sum(n) FILTER (WHERE age IS NULL OR sexe IS NULL), 0) AS nb FROM g)
SELECT age, sexe, n * (1 + nb / tot) AS effectifs_dormants
FROM g, t WHERE age IS NOT NULL AND sexe IS NOT NULL
