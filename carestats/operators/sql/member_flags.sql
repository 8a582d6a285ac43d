-- uses: typed_members, flagged_members
-- Flags and age of every member.
SELECT id_beneficiaire, annee_imm, mois_imm, adherent_actif, adherent_nvx_actif, adherent_ancien_actif,
  adherent_retraite, adherent_conjoint_survivant, type_benef, age
FROM flagged_members
