-- Member records as sent over time: the typed columns that status, sex and age follow from.
SELECT id_envoi, date_extraction, id_beneficiaire,
  CASE lower(strip_accents(trim(type_adherent)))
    WHEN 'actif' THEN 'Actif' WHEN 'retraite/invalide' THEN 'Retraité/Invalide'
    WHEN 'inactif' THEN 'Inactif' WHEN 'orphelin' THEN 'Orphelin' WHEN 'veuf' THEN 'Veuf'
    ELSE nullif(nfc_normalize(trim(type_adherent)), '') END AS type_adherent,
  CASE lower(strip_accents(trim(type_beneficiaire)))
    WHEN 'adherent' THEN 'Adhérent' WHEN 'conjoint' THEN 'Conjoint' WHEN 'enfant' THEN 'Enfant'
    WHEN 'conjoint droit maintenu' THEN 'Conjoint droit maintenu'
    WHEN 'enfant droit maintenu' THEN 'Enfant droit maintenu'
    ELSE nullif(nfc_normalize(trim(type_beneficiaire)), '') END AS type_beneficiaire,
  CASE WHEN regexp_full_match(trim(dnaissance), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(trim(dnaissance), '%m/%d/%Y') AS DATE) END AS dnaissance,
  CASE WHEN upper(trim(sexe)) IN ('M', 'F') THEN upper(trim(sexe)) END AS sexe,
  CASE WHEN regexp_full_match(trim(date_fermeture_droits), '[0-9]{8}')
       THEN CAST(try_strptime(trim(date_fermeture_droits), '%Y%m%d') AS DATE) END AS date_fermeture_droits
FROM envois_affilies
