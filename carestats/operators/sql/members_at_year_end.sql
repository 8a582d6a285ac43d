-- uses: typed_member_log
-- Each person's last record extracted before 2024.
SELECT *, CAST(floor((2023 - year(dnaissance)) / 5.0) + 1 AS BIGINT) AS age_q FROM typed_member_log
WHERE date_extraction < TIMESTAMP '2024-01-01'
QUALIFY row_number() OVER (PARTITION BY id_beneficiaire ORDER BY date_extraction DESC, id_envoi DESC) = 1
