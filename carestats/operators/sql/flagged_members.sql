-- uses: typed_members
-- Members with join year and month, population flags, beneficiary type and completed age on 31 Dec 2023.
SELECT *,
  CAST(year(date_immatriculation) AS INTEGER) AS annee_imm,
  CAST(month(date_immatriculation) AS INTEGER) AS mois_imm,
  CASE WHEN type_beneficiaire = 'Adhérent' AND type_adherent = 'Actif' THEN 1 ELSE 0 END AS adherent_actif,
  CASE WHEN type_beneficiaire = 'Adhérent' AND type_adherent = 'Actif' AND year(date_immatriculation) = 2023 THEN 1 ELSE 0 END AS adherent_nvx_actif,
  CASE WHEN type_beneficiaire = 'Adhérent' AND type_adherent = 'Actif' AND year(date_immatriculation) < 2023 THEN 1 ELSE 0 END AS adherent_ancien_actif,
  CASE WHEN type_beneficiaire = 'Adhérent' AND type_adherent = 'Retraité/Invalide' THEN 1 ELSE 0 END AS adherent_retraite,
  CASE WHEN type_beneficiaire = 'Adhérent' AND type_adherent = 'Veuf' THEN 1 ELSE 0 END AS adherent_conjoint_survivant,
  CASE WHEN type_beneficiaire = 'Adhérent' THEN type_adherent ELSE type_beneficiaire END AS type_benef,
  CAST(2023 - year(dnaissance) AS INTEGER) AS age
FROM typed_members
