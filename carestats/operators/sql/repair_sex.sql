-- uses: typed_members
-- Unknown holder or spouse sex as the opposite of the partner's known sex.
WITH h AS (SELECT id_adherent,
    max(CASE WHEN type_beneficiaire = 'Adhérent' THEN sexe END) AS hs,
    max(CASE WHEN type_beneficiaire = 'Conjoint' THEN sexe END) AS ss,
    bool_or(type_beneficiaire = 'Adhérent') AS has_h, bool_or(type_beneficiaire = 'Conjoint') AS has_s
  FROM typed_members WHERE id_adherent IS NOT NULL GROUP BY id_adherent)
SELECT t.id_beneficiaire, t.id_adherent, t.type_beneficiaire, t.sexe,
  CASE WHEN t.sexe IS NULL AND t.type_beneficiaire = 'Adhérent' AND coalesce(h.has_s, false)
         THEN CASE h.ss WHEN 'M' THEN 'F' WHEN 'F' THEN 'M' END
       WHEN t.sexe IS NULL AND t.type_beneficiaire = 'Conjoint' AND coalesce(h.has_h, false)
         THEN CASE h.hs WHEN 'M' THEN 'F' WHEN 'F' THEN 'M' END
       ELSE t.sexe END AS sexe_corr
FROM typed_members t LEFT JOIN h ON t.id_adherent = h.id_adherent
