-- uses: typed_member_log, typed_claims, current_claim_lines
-- Change of reimbursed cost per act from 2022 to 2023, split by population, use and price.
WITH days AS (SELECT unnest([DATE '2023-01-01', DATE '2024-01-01']) AS day),
records AS (
  SELECT day, l.* FROM days JOIN typed_member_log l ON l.date_extraction < day
  QUALIFY row_number() OVER (PARTITION BY day, id_beneficiaire ORDER BY date_extraction DESC, id_envoi DESC) = 1),
insured AS (
  SELECT count(*) FILTER (day = DATE '2023-01-01') AS n0, count(*) FILTER (day = DATE '2024-01-01') AS n1
  FROM records WHERE date_fermeture_droits IS NULL OR date_fermeture_droits >= day),
lines AS (
  SELECT code_acte, year(date_debut_soin) AS y, montant_rembourse AS m, CASE WHEN coeff IS NULL THEN quantite ELSE quantite * coeff END AS q
  FROM current_claim_lines WHERE year(date_debut_soin) IN (2022, 2023) AND year(date_reception) <= year(date_debut_soin)
    AND year(date_liquidation) <= year(date_debut_soin)),
acts AS (
  SELECT code_acte, coalesce(sum(m) FILTER (y = 2022), 0) AS m0, coalesce(sum(m) FILTER (y = 2023), 0) AS m1,
    coalesce(sum(q) FILTER (y = 2022), 0) AS q0, coalesce(sum(q) FILTER (y = 2023), 0) AS q1
  FROM lines GROUP BY code_acte)
SELECT code_acte, m0 AS montant_2022, m1 AS montant_2023,
  CASE WHEN q0 = 0 OR n0 = 0 THEN 0 ELSE round(m0 * (n1 / n0 - 1), 6) END AS effet_population,
  CASE WHEN q0 = 0 OR n0 = 0 THEN round(m1 - m0, 6) ELSE round(m0 * q1 / q0 - m0 * n1 / n0, 6) END AS effet_recours,
  CASE WHEN q0 = 0 OR n0 = 0 THEN 0 ELSE round(m1 - m0 * q1 / q0, 6) END AS effet_prix
FROM acts, insured
