-- uses: typed_members
-- Households with holder and spouse where one side has no known sex.
WITH h AS (SELECT id_adherent,
    bool_or(type_beneficiaire = 'Adhérent') AS h, bool_or(type_beneficiaire = 'Conjoint') AS s,
    bool_or(type_beneficiaire = 'Adhérent' AND sexe IS NOT NULL) AS hk, bool_or(type_beneficiaire = 'Conjoint' AND sexe IS NOT NULL) AS sk
  FROM typed_members WHERE id_adherent IS NOT NULL GROUP BY id_adherent)
SELECT CAST(count(*) FILTER (WHERE h AND s AND (NOT hk OR NOT sk)) AS BIGINT) AS n FROM h
