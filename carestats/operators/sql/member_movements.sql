-- uses: typed_member_log, members_at_year_end
-- Persons by status on 1 January 2023 and 2024, sex and age band, with their share of the first status.
WITH first AS (
  SELECT * FROM typed_member_log WHERE date_extraction < TIMESTAMP '2023-01-01'
  QUALIFY row_number() OVER (PARTITION BY id_beneficiaire ORDER BY date_extraction DESC, id_envoi DESC) = 1),
moves AS (
  SELECT
    CASE WHEN f.id_beneficiaire IS NULL THEN 'Absent' WHEN f.date_fermeture_droits < DATE '2023-01-01' THEN 'Sorti'
         WHEN f.type_beneficiaire = 'Adhérent' THEN f.type_adherent ELSE f.type_beneficiaire END AS statut_debut,
    CASE WHEN l.date_fermeture_droits < DATE '2024-01-01' THEN 'Sorti'
         WHEN l.type_beneficiaire = 'Adhérent' THEN l.type_adherent ELSE l.type_beneficiaire END AS statut_fin,
    l.sexe, l.age_q
  FROM members_at_year_end l LEFT JOIN first f ON f.id_beneficiaire = l.id_beneficiaire),
counted AS (SELECT statut_debut, statut_fin, sexe, age_q, count(*) AS n FROM moves GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY statut_debut, sexe, age_q) AS taux FROM counted
