-- uses: typed_members, flagged_members, repaired_members
-- Age, base and sex profiled before and after their repair.
WITH m AS (SELECT type_adherent, sexe, avg(assiette_cotisation) AS assiettemoy FROM typed_members
           WHERE type_beneficiaire = 'Adhérent' AND assiette_cotisation > 0 GROUP BY ALL),
h AS (SELECT id_adherent,
    max(CASE WHEN type_beneficiaire = 'Adhérent' THEN sexe END) AS hs, max(CASE WHEN type_beneficiaire = 'Conjoint' THEN sexe END) AS ss,
    bool_or(type_beneficiaire = 'Adhérent') AS has_h, bool_or(type_beneficiaire = 'Conjoint') AS has_s
  FROM typed_members WHERE id_adherent IS NOT NULL GROUP BY id_adherent),
both_repairs AS (
  SELECT r.age, r.age_corr, r.assiette_cotisation, r.sexe,
    CASE WHEN r.type_beneficiaire = 'Adhérent' AND (r.assiette_cotisation IS NULL OR r.assiette_cotisation <= 0)
         THEN m.assiettemoy ELSE r.assiette_cotisation END AS assiette_corr,
    CASE WHEN r.sexe IS NULL AND r.type_beneficiaire = 'Adhérent' AND coalesce(h.has_s, false) THEN CASE h.ss WHEN 'M' THEN 'F' WHEN 'F' THEN 'M' END
         WHEN r.sexe IS NULL AND r.type_beneficiaire = 'Conjoint' AND coalesce(h.has_h, false) THEN CASE h.hs WHEN 'M' THEN 'F' WHEN 'F' THEN 'M' END
         ELSE r.sexe END AS sexe_corr
  FROM repaired_members r
  LEFT JOIN m ON r.type_adherent IS NOT DISTINCT FROM m.type_adherent AND r.sexe IS NOT DISTINCT FROM m.sexe
  LEFT JOIN h ON r.id_adherent = h.id_adherent),
p AS (
  SELECT 'age' AS variable, 'before' AS stage, count(age) AS o, count(*) AS n, avg(age) AS mean, CAST(sum(age) AS DOUBLE) AS total, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value FROM both_repairs
  UNION ALL SELECT 'age' AS variable, 'after' AS stage, count(age_corr) AS o, count(*) AS n, avg(age_corr) AS mean, CAST(sum(age_corr) AS DOUBLE) AS total, CAST(min(age_corr) AS DOUBLE) AS min_value, CAST(max(age_corr) AS DOUBLE) AS max_value FROM both_repairs
  UNION ALL SELECT 'assiette_cotisation' AS variable, 'before' AS stage, count(assiette_cotisation) AS o, count(*) AS n, avg(assiette_cotisation) AS mean, CAST(sum(assiette_cotisation) AS DOUBLE) AS total, CAST(min(assiette_cotisation) AS DOUBLE) AS min_value, CAST(max(assiette_cotisation) AS DOUBLE) AS max_value FROM both_repairs
  UNION ALL SELECT 'assiette_cotisation' AS variable, 'after' AS stage, count(assiette_corr) AS o, count(*) AS n, avg(assiette_corr) AS mean, CAST(sum(assiette_corr) AS DOUBLE) AS total, CAST(min(assiette_corr) AS DOUBLE) AS min_value, CAST(max(assiette_corr) AS DOUBLE) AS max_value FROM both_repairs
  UNION ALL SELECT 'sexe' AS variable, 'before' AS stage, count(sexe) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM both_repairs
  UNION ALL SELECT 'sexe' AS variable, 'after' AS stage, count(sexe_corr) AS o, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM both_repairs)
SELECT variable, stage, CAST(o AS BIGINT) AS n_observed, CAST(n - o AS BIGINT) AS n_missing,
  round(100.0 * o / n, 3) AS pct_observed, round(100.0 * (n - o) / n, 3) AS pct_missing, mean, total, min_value, max_value
FROM p
