-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- New active contributors aged 18 to 65: headcount, weight and mean base.
WITH pop AS (SELECT * FROM prepared_members WHERE adherent_nvx_actif = 1 AND age_corr BETWEEN 18 AND 65),
g AS (SELECT age_corr AS age, sexe, count(*) AS n, avg(assiette_cotisation) AS salaire_moyen FROM pop GROUP BY ALL),
t AS (SELECT sum(n) FILTER (WHERE sexe IS NOT NULL) AS tot, coalesce(sum(n) FILTER (WHERE sexe IS NULL), 0) AS nb FROM g)
SELECT age, sexe, n * (1 + nb / tot) AS effectif, n * (1 + nb / tot) / (tot + nb) AS poids, salaire_moyen
FROM g, t WHERE sexe IS NOT NULL
