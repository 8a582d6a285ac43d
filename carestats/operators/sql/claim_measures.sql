-- uses: typed_claims, claims_cutoff, prepared_claims
-- Effective quantities and rates of the cut-off claims.
SELECT id_prestation, quantite, coeff, CAST(quantite_calcule AS INTEGER) AS quantite_calcule, taux_remboursement FROM prepared_claims
