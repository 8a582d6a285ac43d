-- uses: typed_claims
-- Unassigned act types spread over assigned ones in proportion to their frequency, by md5 bucket of the line id.
WITH r AS (SELECT id_prestation, CASE WHEN type_acte IN ('Ambulatoire', 'Hospitalisation') THEN type_acte END AS c FROM typed_claims WHERE type_acte IS NOT NULL),
f AS (SELECT c, count(*) AS n FROM r WHERE c IS NOT NULL GROUP BY c),
b AS (SELECT c AS cc, (sum(n) OVER (ORDER BY c) - n) / sum(n) OVER () AS lo, sum(n) OVER (ORDER BY c) / sum(n) OVER () AS hi FROM f),
u AS (SELECT *, CAST(('0x' || substr(md5(CAST(id_prestation AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296 AS h FROM r)
SELECT coalesce(c, cc) AS type_acte, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE c IS NULL) AS BIGINT) AS moved
FROM u LEFT JOIN b ON u.c IS NULL AND h >= lo AND h < hi GROUP BY 1
