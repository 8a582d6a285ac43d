-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- Rows of each input population and those with unknown age or sex.
SELECT population, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_missing AS BIGINT) AS n_missing FROM (VALUES ('actives'), ('new_actives'), ('former_actives'), ('retired'), ('survivors'), ('everyone')) v(population)
JOIN (
  SELECT 'actives' AS p, count(*) FILTER (WHERE adherent_actif = 1) AS n_rows, count(*) FILTER (WHERE adherent_actif = 1 AND (age_corr IS NULL OR sexe IS NULL)) AS n_missing FROM prepared_members
  UNION ALL SELECT 'new_actives', count(*) FILTER (WHERE adherent_nvx_actif = 1 AND age_corr BETWEEN 18 AND 65), count(*) FILTER (WHERE adherent_nvx_actif = 1 AND age_corr BETWEEN 18 AND 65 AND sexe IS NULL) FROM prepared_members
  UNION ALL SELECT 'former_actives', count(*) FILTER (WHERE adherent_ancien_actif = 1), count(*) FILTER (WHERE adherent_ancien_actif = 1 AND (age_corr IS NULL OR sexe IS NULL)) FROM prepared_members
  UNION ALL SELECT 'retired', count(*) FILTER (WHERE adherent_retraite = 1), count(*) FILTER (WHERE adherent_retraite = 1 AND (age_corr IS NULL OR sexe IS NULL)) FROM prepared_members
  UNION ALL SELECT 'survivors', count(*) FILTER (WHERE adherent_conjoint_survivant = 1), count(*) FILTER (WHERE adherent_conjoint_survivant = 1 AND (age_corr IS NULL OR sexe IS NULL)) FROM prepared_members
  UNION ALL SELECT 'everyone', count(*), count(*) FILTER (WHERE age_corr IS NULL OR sexe IS NULL) FROM prepared_members
) c ON c.p = v.population
