-- uses: typed_members, flagged_members
-- Observed and missing counts and shares of every typed member column and the age, with statistics of numeric ones.
WITH p AS (
  SELECT 'id_beneficiaire' AS column_name, count(id_beneficiaire) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'id_adherent' AS column_name, count(id_adherent) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'type_adherent' AS column_name, count(type_adherent) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'type_beneficiaire' AS column_name, count(type_beneficiaire) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'dnaissance' AS column_name, count(dnaissance) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'sexe' AS column_name, count(sexe) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'assiette_cotisation' AS column_name, count(assiette_cotisation) AS o, count(*) AS n, avg(assiette_cotisation) AS mean, CAST(sum(assiette_cotisation) AS DOUBLE) AS total, CAST(min(assiette_cotisation) AS DOUBLE) AS min_value, CAST(max(assiette_cotisation) AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'date_fermeture_droits' AS column_name, count(date_fermeture_droits) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'ville' AS column_name, count(ville) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'date_immatriculation' AS column_name, count(date_immatriculation) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'nombre_mois' AS column_name, count(nombre_mois) AS o, count(*) AS n, avg(nombre_mois) AS mean, CAST(sum(nombre_mois) AS DOUBLE) AS total, CAST(min(nombre_mois) AS DOUBLE) AS min_value, CAST(max(nombre_mois) AS DOUBLE) AS max_value FROM flagged_members
  UNION ALL SELECT 'age' AS column_name, count(age) AS o, count(*) AS n, avg(age) AS mean, CAST(sum(age) AS DOUBLE) AS total, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value FROM flagged_members)
SELECT column_name, CAST(o AS BIGINT) AS n_observed, CAST(n - o AS BIGINT) AS n_missing,
  round(100.0 * o / n, 3) AS pct_observed, round(100.0 * (n - o) / n, 3) AS pct_missing, mean, total, min_value, max_value
FROM p
