-- uses: typed_claims, claims_cutoff
-- Cut-off claims with effective quantity and rate on a 0-1 scale.
WITH m AS (SELECT avg(taux_remboursement) AS mr FROM claims_cutoff),
r AS (SELECT c.* REPLACE (CASE WHEN m.mr > 1 THEN c.taux_remboursement / 100 ELSE c.taux_remboursement END AS taux_remboursement),
        CASE WHEN c.coeff IS NOT NULL THEN c.quantite * c.coeff ELSE c.quantite END AS quantite_calcule
      FROM claims_cutoff c, m)
SELECT * REPLACE (CASE WHEN taux_remboursement > 1 THEN CAST(1 AS DOUBLE) ELSE taux_remboursement END AS taux_remboursement) FROM r
