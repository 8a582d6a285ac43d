-- uses: typed_members, flagged_members, repaired_members, prepared_members, ages, active_headcount, new_actives, retired_headcount, survivor_headcount, dormant_headcount
-- The five headcount inputs laid out by age, one row per (input, age).
SELECT 'actives' AS input_name, a.age,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_M END AS eff_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_F END AS eff_F,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_M END AS moy_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_F END AS moy_F,
    CAST(NULL AS DOUBLE) AS poids_H, CAST(NULL AS DOUBLE) AS poids_F
  FROM (SELECT age FROM ages UNION SELECT age FROM active_headcount) a
  LEFT JOIN (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF, max(CASE WHEN sexe = 'M' THEN effectifs_actifs_cotisants END) AS e_M, max(CASE WHEN sexe = 'F' THEN effectifs_actifs_cotisants END) AS e_F, max(CASE WHEN sexe = 'M' THEN salaire_moyen END) AS m_M, max(CASE WHEN sexe = 'F' THEN salaire_moyen END) AS m_F FROM active_headcount GROUP BY age) w ON a.age = w.age
UNION ALL
SELECT 'new_actives' AS input_name, a.age,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_M END AS eff_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_F END AS eff_F,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_M END AS moy_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_F END AS moy_F,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.p_M END AS poids_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.p_F END AS poids_F
  FROM (SELECT age FROM ages UNION SELECT age FROM new_actives) a
  LEFT JOIN (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF, max(CASE WHEN sexe = 'M' THEN effectif END) AS e_M, max(CASE WHEN sexe = 'F' THEN effectif END) AS e_F, max(CASE WHEN sexe = 'M' THEN salaire_moyen END) AS m_M, max(CASE WHEN sexe = 'F' THEN salaire_moyen END) AS m_F, max(CASE WHEN sexe = 'M' THEN poids END) AS p_M, max(CASE WHEN sexe = 'F' THEN poids END) AS p_F FROM new_actives GROUP BY age) w ON a.age = w.age
UNION ALL
SELECT 'retired' AS input_name, a.age,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_M END AS eff_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_F END AS eff_F,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_M END AS moy_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_F END AS moy_F,
    CAST(NULL AS DOUBLE) AS poids_H, CAST(NULL AS DOUBLE) AS poids_F
  FROM (SELECT age FROM ages UNION SELECT age FROM retired_headcount) a
  LEFT JOIN (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF, max(CASE WHEN sexe = 'M' THEN effectifs_retraites END) AS e_M, max(CASE WHEN sexe = 'F' THEN effectifs_retraites END) AS e_F, max(CASE WHEN sexe = 'M' THEN pension_moyenne END) AS m_M, max(CASE WHEN sexe = 'F' THEN pension_moyenne END) AS m_F FROM retired_headcount GROUP BY age) w ON a.age = w.age
UNION ALL
SELECT 'survivors' AS input_name, a.age,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_M END AS eff_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_F END AS eff_F,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_M END AS moy_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.m_F END AS moy_F,
    CAST(NULL AS DOUBLE) AS poids_H, CAST(NULL AS DOUBLE) AS poids_F
  FROM (SELECT age FROM ages UNION SELECT age FROM survivor_headcount) a
  LEFT JOIN (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF, max(CASE WHEN sexe = 'M' THEN effectifs_conjoints_survivants END) AS e_M, max(CASE WHEN sexe = 'F' THEN effectifs_conjoints_survivants END) AS e_F, max(CASE WHEN sexe = 'M' THEN pension_moyenne END) AS m_M, max(CASE WHEN sexe = 'F' THEN pension_moyenne END) AS m_F FROM survivor_headcount GROUP BY age) w ON a.age = w.age
UNION ALL
SELECT 'dormant' AS input_name, a.age,
    CASE WHEN w.hM IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_M END AS eff_H, CASE WHEN w.hF IS NULL THEN CAST(0 AS DOUBLE) ELSE w.e_F END AS eff_F,
    CAST(NULL AS DOUBLE) AS moy_H, CAST(NULL AS DOUBLE) AS moy_F,
    CAST(NULL AS DOUBLE) AS poids_H, CAST(NULL AS DOUBLE) AS poids_F
  FROM (SELECT age FROM ages UNION SELECT age FROM dormant_headcount) a
  LEFT JOIN (SELECT age, max(CASE WHEN sexe = 'M' THEN 1 END) AS hM, max(CASE WHEN sexe = 'F' THEN 1 END) AS hF, max(CASE WHEN sexe = 'M' THEN effectifs_dormants END) AS e_M, max(CASE WHEN sexe = 'F' THEN effectifs_dormants END) AS e_F FROM dormant_headcount GROUP BY age) w ON a.age = w.age
