-- uses: typed_claims
-- The version of each claim line settled last; between ties the greatest row.
SELECT * FROM typed_claims
QUALIFY row_number() OVER (PARTITION BY id_prestation ORDER BY date_liquidation DESC NULLS LAST,
  id_adherent_c DESC NULLS LAST, id_beneficiaire_c DESC NULLS LAST, rang DESC NULLS LAST, date_debut_soin DESC NULLS LAST,
  date_reception DESC NULLS LAST, date_paiement DESC NULLS LAST, code_acte DESC NULLS LAST, libelle_acte DESC NULLS LAST,
  secteur_de_soins DESC NULLS LAST, type_acte DESC NULLS LAST, coeff DESC NULLS LAST, quantite DESC NULLS LAST,
  prix_unitaire DESC NULLS LAST, taux_remboursement DESC NULLS LAST, montant_rembourse DESC NULLS LAST,
  montant_engage DESC NULLS LAST) = 1
