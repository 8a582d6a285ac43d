-- uses: typed_drugs
-- Drug deliveries with effective quantity and rate on a 0-1 scale.
WITH m AS (SELECT avg(taux_remboursement_m) AS mr FROM typed_drugs),
r AS (SELECT d.* REPLACE (CASE WHEN m.mr > 1 THEN d.taux_remboursement_m / 100 ELSE d.taux_remboursement_m END AS taux_remboursement_m),
        d.quantite_medic AS quantite_calcule FROM typed_drugs d, m)
SELECT * REPLACE (CASE WHEN taux_remboursement_m > 1 THEN CAST(1 AS DOUBLE) ELSE taux_remboursement_m END AS taux_remboursement_m) FROM r
