-- uses: typed_members, flagged_members, repaired_members, prepared_members, typed_agreements, ald_flag, members_flagged_ald, unmatched_ald, ages, active_headcount, new_actives, retired_headcount, survivor_headcount, dormant_headcount, activity_density, child_sex_ratio, ald_prevalence, base_distribution_actives, base_distribution_pensioners, typed_claims, claims_cutoff, prepared_claims, claims_with_members, typed_drugs, prepared_drugs, drugs_with_members
-- Rows of every output of the full run.
WITH kc AS (SELECT * FROM claims_with_members WHERE sexe IS NOT NULL AND prix_unitaire > 0 AND quantite > 0 AND taux_remboursement > 0),
kd AS (SELECT * FROM drugs_with_members WHERE sexe IS NOT NULL AND prix_unitaire_m > 0 AND quantite_medic > 0 AND taux_remboursement_m > 0),
pop AS (
  SELECT count(*) AS n FROM (SELECT age FROM ages UNION SELECT age FROM active_headcount)
  UNION ALL SELECT count(*) FROM (SELECT age FROM ages UNION SELECT age FROM new_actives)
  UNION ALL SELECT count(*) FROM (SELECT age FROM ages UNION SELECT age FROM retired_headcount)
  UNION ALL SELECT count(*) FROM (SELECT age FROM ages UNION SELECT age FROM survivor_headcount)
  UNION ALL SELECT count(*) FROM (SELECT age FROM ages UNION SELECT age FROM dormant_headcount))
SELECT * FROM (VALUES
  ('population_inputs_export', (SELECT CAST(sum(n) AS BIGINT) FROM pop)),
  ('age_sex_table_export', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT age FROM ages UNION SELECT age FROM activity_density
                            UNION SELECT age FROM child_sex_ratio UNION SELECT age FROM ald_prevalence))),
  ('distribution_export', (SELECT CAST(count(*) AS BIGINT) FROM base_distribution_actives) + (SELECT CAST(count(*) AS BIGINT) FROM base_distribution_pensioners)),
  ('consumption_frequency_export',
     (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT code_acte, prix_unitaire, taux_remboursement FROM kc WHERE substr(code_acte, 1, 2) NOT IN ('ph', 'Ph', 'PH')))
     + (SELECT CAST(count(DISTINCT taux_remboursement) AS BIGINT) FROM kc WHERE substr(code_acte, 1, 2) IN ('ph', 'Ph', 'PH'))),
  ('drug_frequency_export', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT code_medic, prix_unitaire_m, taux_remboursement_m FROM kd))),
  ('unmatched_ald', CAST(1 AS BIGINT)),
  ('unmatched_claims', CAST(1 AS BIGINT)),
  ('late_claim_rates', CAST(1 AS BIGINT)),
  ('reconcile_consumption', CAST(1 AS BIGINT)),
  ('reconcile_pharmacy', CAST(1 AS BIGINT)),
  ('reconcile_drug', CAST(1 AS BIGINT))) v(output_name, n_rows)
