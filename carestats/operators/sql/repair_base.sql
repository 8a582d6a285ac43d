-- uses: typed_members
-- Holder bases missing or not positive replaced by the mean positive holder base of status and sex.
WITH m AS (SELECT type_adherent, sexe, avg(assiette_cotisation) AS assiettemoy FROM typed_members
           WHERE type_beneficiaire = 'Adhérent' AND assiette_cotisation > 0 GROUP BY ALL)
SELECT t.id_beneficiaire, t.type_adherent, t.sexe, t.assiette_cotisation,
  CASE WHEN t.type_beneficiaire = 'Adhérent' AND (t.assiette_cotisation IS NULL OR t.assiette_cotisation <= 0)
       THEN m.assiettemoy ELSE t.assiette_cotisation END AS assiette_corr
FROM typed_members t LEFT JOIN m ON t.type_adherent IS NOT DISTINCT FROM m.type_adherent AND t.sexe IS NOT DISTINCT FROM m.sexe
