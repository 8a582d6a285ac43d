-- Date columns of the raw extracts checked against their pattern.
WITH c AS (
  SELECT 'affilies' AS table_name, 'dnaissance' AS column_name, 'MM/dd/yyyy' AS pattern, count(*) FILTER (WHERE trim(dnaissance) <> '') AS v,
    count(*) FILTER (WHERE regexp_full_match(trim(dnaissance), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(trim(dnaissance), '%m/%d/%Y') IS NOT NULL) AS p FROM affilies
  UNION ALL SELECT 'affilies', 'date_immatriculation', 'MM/dd/yyyy', count(*) FILTER (WHERE trim(date_immatriculation) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_immatriculation), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(trim(date_immatriculation), '%m/%d/%Y') IS NOT NULL) FROM affilies
  UNION ALL SELECT 'affilies', 'date_fermeture_droits', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_fermeture_droits) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_fermeture_droits), '[0-9]{8}') AND try_strptime(trim(date_fermeture_droits), '%Y%m%d') IS NOT NULL) FROM affilies
  UNION ALL SELECT 'accords_ald', 'date_debut_accord_ald', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_debut_accord_ald) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_debut_accord_ald), '[0-9]{8}') AND try_strptime(trim(date_debut_accord_ald), '%Y%m%d') IS NOT NULL) FROM accords_ald
  UNION ALL SELECT 'accords_ald', 'date_fin_accord_ald', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_fin_accord_ald) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_fin_accord_ald), '[0-9]{8}') AND try_strptime(trim(date_fin_accord_ald), '%Y%m%d') IS NOT NULL) FROM accords_ald
  UNION ALL SELECT 'prestations', 'date_debut_soin', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_debut_soin) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_debut_soin), '[0-9]{8}') AND try_strptime(trim(date_debut_soin), '%Y%m%d') IS NOT NULL) FROM prestations
  UNION ALL SELECT 'prestations', 'date_reception', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_reception) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_reception), '[0-9]{8}') AND try_strptime(trim(date_reception), '%Y%m%d') IS NOT NULL) FROM prestations
  UNION ALL SELECT 'prestations', 'date_liquidation', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_liquidation) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_liquidation), '[0-9]{8}') AND try_strptime(trim(date_liquidation), '%Y%m%d') IS NOT NULL) FROM prestations
  UNION ALL SELECT 'prestations', 'date_paiement', 'yyyyMMdd', count(*) FILTER (WHERE trim(date_paiement) <> ''),
    count(*) FILTER (WHERE regexp_full_match(trim(date_paiement), '[0-9]{8}') AND try_strptime(trim(date_paiement), '%Y%m%d') IS NOT NULL) FROM prestations)
SELECT table_name, column_name, pattern, CAST(v AS BIGINT) AS n_values, CAST(p AS BIGINT) AS n_parsed,
  CAST(CASE WHEN p = v AND v > 0 THEN 2 WHEN p = 0 THEN 0 ELSE 1 END AS INTEGER) AS status FROM c
