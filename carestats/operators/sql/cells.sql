-- The 88 demographic cells.
SELECT a AS is_ALD, s AS sexe, CAST(b AS BIGINT) AS age_q, concat(a, '_', s, '_', b) AS cell
FROM (SELECT unnest([0, 1]) AS a), (SELECT unnest(['M', 'F']) AS s), (SELECT unnest(range(1, 23)) AS b)
