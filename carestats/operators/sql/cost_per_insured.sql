-- uses: typed_member_log, members_at_year_end, typed_agreements, ald_flag, typed_claims, current_claim_lines
-- Reimbursed cost in 2023 per person by illness flag, sex, age band and kind of care.
WITH persons AS (
  SELECT m.id_beneficiaire, coalesce(a.is_ALD, 0) AS is_ALD, m.sexe, m.age_q
  FROM members_at_year_end m LEFT JOIN ald_flag a ON a.id_beneficiaire_ald = m.id_beneficiaire
  WHERE m.sexe IS NOT NULL AND m.age_q IS NOT NULL),
kinds AS (SELECT unnest(['Pharmacie', 'Ambulatoire', 'Hospitalisation', 'Autre']) AS poste),
cells AS (SELECT is_ALD, sexe, age_q, count(*) AS n_assures FROM persons GROUP BY ALL),
spent AS (
  SELECT p.is_ALD, p.sexe, p.age_q,
    CASE WHEN substr(c.code_acte, 1, 2) IN ('ph', 'Ph', 'PH') THEN 'Pharmacie'
         WHEN c.type_acte IN ('Ambulatoire', 'Hospitalisation') THEN c.type_acte ELSE 'Autre' END AS poste,
    count(DISTINCT p.id_beneficiaire) AS n, coalesce(sum(c.montant_rembourse), 0) AS m
  FROM current_claim_lines c JOIN persons p ON p.id_beneficiaire = c.id_beneficiaire_c
  WHERE year(date_debut_soin) = 2023 AND year(date_reception) <= 2023 AND year(date_liquidation) <= 2023
  GROUP BY ALL)
SELECT c.is_ALD, c.sexe, c.age_q, k.poste, c.n_assures, coalesce(s.n, 0) AS n_consommants, coalesce(s.m, 0) AS montant,
  coalesce(s.m, 0) / c.n_assures AS cout_moyen
FROM cells c CROSS JOIN kinds k
LEFT JOIN spent s ON s.is_ALD = c.is_ALD AND s.sexe = c.sexe AND s.age_q = c.age_q AND s.poste = k.poste
