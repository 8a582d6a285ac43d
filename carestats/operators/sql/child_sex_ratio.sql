-- uses: typed_members, flagged_members, repaired_members, prepared_members
-- Share of boys among children by age.
SELECT age_corr AS age, CAST(count(*) FILTER (WHERE sexe = 'M') AS BIGINT) AS N_H, CAST(count(*) AS BIGINT) AS N,
  count(*) FILTER (WHERE sexe = 'M') / count(*) AS taux_masc
FROM prepared_members WHERE type_beneficiaire = 'Enfant' AND age_corr IS NOT NULL GROUP BY ALL
