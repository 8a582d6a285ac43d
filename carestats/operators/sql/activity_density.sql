-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- Mean share of the year worked by former actives.
SELECT age_corr AS age, sexe, avg(nombre_mois / 12) AS densite_travail
FROM prepared_members WHERE adherent_ancien_actif = 1 AND age_corr IS NOT NULL AND sexe IS NOT NULL GROUP BY ALL
