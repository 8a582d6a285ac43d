-- uses: typed_members, flagged_members
-- Annual base from the join month.
SELECT id_beneficiaire, assiette_cotisation,
  CASE WHEN adherent_nvx_actif = 1 THEN assiette_cotisation * 12 / greatest(1, 12 - mois_imm)
       WHEN adherent_ancien_actif = 1 THEN assiette_cotisation END AS assiette_cotisation_annualisee
FROM flagged_members
