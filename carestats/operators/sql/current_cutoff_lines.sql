-- uses: typed_claims, current_claim_lines
-- Current claim lines cared for, received and settled by the end of 2023.
SELECT * FROM current_claim_lines
WHERE year(date_debut_soin) <= 2023 AND year(date_reception) <= 2023 AND year(date_liquidation) <= 2023
