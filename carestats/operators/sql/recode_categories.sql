-- Raw category spellings with their canonical values.
WITH s AS (
  SELECT 'type_adherent' AS column_name, type_adherent AS raw_value, count(*) AS n_rows FROM affilies GROUP BY 2
  UNION ALL SELECT 'type_beneficiaire', type_beneficiaire, count(*) FROM affilies GROUP BY 2
  UNION ALL SELECT 'sexe', sexe, count(*) FROM affilies GROUP BY 2
  UNION ALL SELECT 'type_acte', type_acte, count(*) FROM prestations GROUP BY 2
  UNION ALL SELECT 'secteur_de_soins', secteur_de_soins, count(*) FROM prestations GROUP BY 2
  UNION ALL SELECT 'type_acte_m', type_acte_m, count(*) FROM delivrances GROUP BY 2
  UNION ALL SELECT 'type_medicament', type_medicament, count(*) FROM delivrances GROUP BY 2),
v(column_name, k, canonical_value) AS (VALUES
  ('type_adherent', 'actif', 'Actif'), ('type_adherent', 'retraite/invalide', 'Retraité/Invalide'),
  ('type_adherent', 'inactif', 'Inactif'), ('type_adherent', 'orphelin', 'Orphelin'), ('type_adherent', 'veuf', 'Veuf'),
  ('type_beneficiaire', 'adherent', 'Adhérent'), ('type_beneficiaire', 'conjoint', 'Conjoint'), ('type_beneficiaire', 'enfant', 'Enfant'),
  ('type_beneficiaire', 'conjoint droit maintenu', 'Conjoint droit maintenu'), ('type_beneficiaire', 'enfant droit maintenu', 'Enfant droit maintenu'),
  ('sexe', 'm', 'M'), ('sexe', 'f', 'F'),
  ('type_acte', 'ambulatoire', 'Ambulatoire'), ('type_acte', 'hospitalisation', 'Hospitalisation'),
  ('secteur_de_soins', 'public', 'Public'), ('secteur_de_soins', 'prive', 'Privé'),
  ('type_acte_m', 'ambulatoire', 'Ambulatoire'), ('type_acte_m', 'hospitalisation', 'Hospitalisation'),
  ('type_medicament', 'generique', 'Générique'), ('type_medicament', 'princeps', 'Princeps'), ('type_medicament', 'biosimilaire', 'Biosimilaire'))
SELECT s.column_name, s.raw_value, CAST(s.n_rows AS BIGINT) AS n_rows, v.canonical_value
FROM s LEFT JOIN v ON s.column_name = v.column_name AND lower(strip_accents(trim(s.raw_value))) = v.k
