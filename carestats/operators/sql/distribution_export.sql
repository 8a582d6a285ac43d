-- uses: typed_members, flagged_members, repaired_members, prepared_members, base_distribution_actives, base_distribution_pensioners
-- Both base distributions, labelled by population.
SELECT 'actifs' AS population, r_assiette AS r, sexe, share FROM base_distribution_actives
UNION ALL SELECT 'pensionnes', r_pension, sexe, share FROM base_distribution_pensioners
