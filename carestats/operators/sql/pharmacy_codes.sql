-- uses: typed_claims, claims_cutoff, prepared_claims
-- Distinct pharmacy codes of the prepared claims.
SELECT DISTINCT code_acte FROM prepared_claims WHERE substr(code_acte, 1, 2) IN ('ph', 'Ph', 'PH')
