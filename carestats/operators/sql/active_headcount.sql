-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- Active contributors by age and sex, missing rows spread pro rata.
WITH pop AS (SELECT * FROM prepared_members WHERE adherent_actif = 1),
g AS (SELECT age_corr AS age, sexe, count(*) AS n, avg(assiette_cotisation_annualisee) AS salaire_moyen FROM pop GROUP BY ALL),
t AS (SELECT sum(n) FILTER (WHERE age IS NOT NULL AND sexe IS NOT NULL) AS tot,
             coalesce(sum(n) FILTER (WHERE age IS NULL OR sexe IS NULL), 0) AS nb FROM g)
SELECT age, sexe, n * (1 + nb / tot) AS effectifs_actifs_cotisants, salaire_moyen
FROM g, t WHERE age IS NOT NULL AND sexe IS NOT NULL
