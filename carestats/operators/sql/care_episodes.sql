-- uses: typed_claims, current_claim_lines, current_cutoff_lines
-- A line more than 30 days after the person's line before it starts a new episode.
WITH gaps AS (
  SELECT *, CASE WHEN date_debut_soin - lag(date_debut_soin) OVER w <= 30 THEN 0 ELSE 1 END AS starts
  FROM current_cutoff_lines WINDOW w AS (PARTITION BY id_beneficiaire_c ORDER BY date_debut_soin, id_prestation)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id_beneficiaire_c ORDER BY date_debut_soin, id_prestation) AS episode FROM gaps)
SELECT id_beneficiaire_c, min(date_debut_soin) AS debut, max(date_debut_soin) AS fin, count(*) AS n_lignes,
  count(DISTINCT date_debut_soin) AS n_jours, coalesce(sum(montant_rembourse), 0) AS montant,
  max(CASE WHEN type_acte = 'Hospitalisation' THEN 1 ELSE 0 END) AS hospitalisation
FROM numbered GROUP BY id_beneficiaire_c, episode
