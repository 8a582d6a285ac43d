-- uses: typed_members, flagged_members
-- Implausible ages per rule.
SELECT 'active_under_15' AS rule, CAST(count(*) FILTER (WHERE age < 15 AND type_benef = 'Actif') AS BIGINT) AS n FROM flagged_members
UNION ALL SELECT 'active_over_70', CAST(count(*) FILTER (WHERE age > 70 AND type_benef = 'Actif') AS BIGINT) FROM flagged_members
UNION ALL SELECT 'widowed_under_16', CAST(count(*) FILTER (WHERE age < 16 AND type_benef = 'Veuf') AS BIGINT) FROM flagged_members
UNION ALL SELECT 'over_110', CAST(count(*) FILTER (WHERE age > 110) AS BIGINT) FROM flagged_members
