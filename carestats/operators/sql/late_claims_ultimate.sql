-- uses: typed_claims, current_claim_lines
-- Chain ladder of reimbursed amounts by quarter of care and quarters until reception.
WITH lines AS (
  SELECT year(date_debut_soin) * 4 + quarter(date_debut_soin) - 1 AS i,
    year(date_reception) * 4 + quarter(date_reception) - 1 AS j, montant_rembourse AS m
  FROM current_claim_lines WHERE date_debut_soin <= date_reception AND date_reception <= DATE '2023-12-31'),
care AS (SELECT DISTINCT i, 2023 * 4 + 3 - i AS l FROM lines),
delays AS (SELECT unnest(range(0, (SELECT max(l) + 1 FROM care))) AS d),
c AS (SELECT care.i, care.l, d, coalesce((SELECT sum(m) FROM lines WHERE lines.i = care.i AND lines.j - lines.i <= d), 0) AS paid
      FROM care JOIN delays ON d <= care.l),
f AS (SELECT a.d, CASE WHEN sum(a.paid) = 0 THEN 1 ELSE sum(b.paid) / sum(a.paid) END AS f
      FROM c a JOIN c b ON a.i = b.i AND b.d = a.d + 1 GROUP BY a.d)
SELECT make_date(CAST(i // 4 AS BIGINT), CAST(i % 4 * 3 + 1 AS BIGINT), 1) AS trimestre_soin, paid AS montant_recu,
  coalesce((SELECT product(f) FROM f WHERE f.d >= c.l), 1) AS facteur,
  paid * coalesce((SELECT product(f) FROM f WHERE f.d >= c.l), 1) AS montant_ultime
FROM c WHERE d = l
