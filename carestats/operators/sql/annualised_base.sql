-- uses: typed_members
-- Annual base from the months contributed.
SELECT id_beneficiaire, assiette_cotisation, nombre_mois,
  CASE WHEN nombre_mois IS NOT NULL AND nombre_mois <> 0 THEN assiette_cotisation * 12 / least(nombre_mois, 12)
       ELSE CAST(0 AS DOUBLE) END AS assiette_cotisation_annualisee
FROM typed_members
