-- uses: typed_members
-- Holders with a zero or negative base.
SELECT CAST(count(*) AS BIGINT) AS n FROM typed_members WHERE type_beneficiaire = 'Adhérent' AND assiette_cotisation <= 0
