-- Ids without a member, against every member id of about the same length.
WITH carried AS (
  SELECT id_beneficiaire_c AS id FROM prestations UNION ALL SELECT id_beneficiaire_m FROM delivrances
  UNION ALL SELECT id_beneficiaire_ald FROM accords_ald),
known AS (SELECT DISTINCT id_beneficiaire AS id FROM affilies),
unknown AS (SELECT id, count(*) AS n FROM carried WHERE id NOT IN (SELECT id FROM known) GROUP BY id),
near AS (SELECT u.id, k.id AS candidate FROM unknown u JOIN known k ON abs(length(u.id) - length(k.id)) <= 1 AND levenshtein(u.id, k.id) = 1)
SELECT u.id AS id_inconnu, any_value(u.n) AS n_lignes, count(candidate) AS n_candidats,
  CASE WHEN count(candidate) = 1 THEN min(candidate) END AS id_propose
FROM unknown u LEFT JOIN near ON near.id = u.id GROUP BY u.id
