-- Ages 0 to 110 as doubles.
SELECT CAST(a AS DOUBLE) AS age FROM (SELECT unnest(range(0, 111)) AS a)
