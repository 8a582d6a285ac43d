-- uses: typed_claims
-- Shares of the year's care lines not yet received or not yet settled.
WITH c AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE year(date_debut_soin) <= 2023) AS nc,
    count(*) FILTER (WHERE year(date_debut_soin) <= 2023 AND year(date_reception) <= 2023) AS nr,
    count(*) FILTER (WHERE year(date_debut_soin) <= 2023 AND year(date_reception) <= 2023 AND year(date_liquidation) <= 2023) AS nl
  FROM typed_claims)
SELECT CAST(n AS BIGINT) AS Base_initiale, CAST(nc AS BIGINT) AS Sinistres_annee,
  CASE WHEN nc = 0 THEN CAST(nc - nr AS DOUBLE) ELSE (nc - nr) / nc END AS Nb_tardifs,
  CASE WHEN nc = 0 THEN CAST(nr - nl AS DOUBLE) ELSE (nr - nl) / nc END AS Nb_tardifs_liquidation
FROM c
