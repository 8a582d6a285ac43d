-- uses: typed_members, typed_claims, typed_drugs
-- Category columns treated by the plan: mapped, then unassigned values spread by a hash of id and column.
WITH cells AS (
  SELECT 'type_adherent' AS column_name, CAST(id_beneficiaire AS VARCHAR) AS id, type_adherent AS raw, type_adherent AS value, ['Actif', 'Inactif', 'Retraité/Invalide', 'Veuf'] AS assigned
    FROM typed_members WHERE type_adherent IS NOT NULL AND type_beneficiaire IS NOT NULL
  UNION ALL SELECT 'type_beneficiaire' AS column_name, CAST(id_beneficiaire AS VARCHAR) AS id, type_beneficiaire AS raw, CASE type_beneficiaire WHEN 'Conjoint droit maintenu' THEN 'Conjoint' WHEN 'Enfant droit maintenu' THEN 'Enfant' ELSE type_beneficiaire END AS value, ['Adhérent', 'Conjoint', 'Enfant'] AS assigned
    FROM typed_members WHERE type_adherent IS NOT NULL AND type_beneficiaire IS NOT NULL
  UNION ALL SELECT 'type_acte' AS column_name, CAST(id_prestation AS VARCHAR) AS id, type_acte AS raw, CASE type_acte WHEN 'AMBU' THEN 'Ambulatoire' ELSE type_acte END AS value, ['Ambulatoire', 'Hospitalisation'] AS assigned
    FROM typed_claims WHERE type_acte IS NOT NULL AND secteur_de_soins IS NOT NULL
  UNION ALL SELECT 'secteur_de_soins' AS column_name, CAST(id_prestation AS VARCHAR) AS id, secteur_de_soins AS raw, secteur_de_soins AS value, ['Privé', 'Public'] AS assigned
    FROM typed_claims WHERE type_acte IS NOT NULL AND secteur_de_soins IS NOT NULL
  UNION ALL SELECT 'type_acte_m' AS column_name, CAST(id_delivrance AS VARCHAR) AS id, type_acte_m AS raw, type_acte_m AS value, ['Ambulatoire', 'Hospitalisation'] AS assigned
    FROM typed_drugs WHERE type_acte_m IS NOT NULL),
counts AS (SELECT column_name, value, count(*) AS n FROM cells WHERE list_contains(assigned, value) GROUP BY ALL),
intervals AS (
  SELECT column_name, value AS target, (sum(n) OVER w - n) / sum(n) OVER (PARTITION BY column_name) AS lo, sum(n) OVER w / sum(n) OVER (PARTITION BY column_name) AS hi
  FROM counts WINDOW w AS (PARTITION BY column_name ORDER BY value)),
placed AS (SELECT *, CAST('0x' || substr(md5(id || ':' || column_name), 1, 8) AS BIGINT) / 4294967296 AS h, NOT list_contains(assigned, value) AS moved FROM cells)
SELECT p.column_name, CASE WHEN moved THEN target ELSE value END AS valeur, count(*) AS n,
  count(*) FILTER (raw <> value) AS recodes, count(*) FILTER (moved) AS deplaces
FROM placed p LEFT JOIN intervals i ON moved AND i.column_name = p.column_name AND h >= lo AND h < hi
GROUP BY ALL
