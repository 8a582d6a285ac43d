-- uses: typed_members, typed_agreements, typed_claims, typed_drugs
-- Missing values per column of the four typed extracts.
WITH c AS (
  SELECT 'affilies' AS table_name, 'id_beneficiaire' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_beneficiaire IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'id_adherent' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_adherent IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'type_adherent' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_adherent IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'type_beneficiaire' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_beneficiaire IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'dnaissance' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dnaissance IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'sexe' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE sexe IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'assiette_cotisation' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE assiette_cotisation IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'date_fermeture_droits' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_fermeture_droits IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'ville' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ville IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'date_immatriculation' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_immatriculation IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'affilies' AS table_name, 'nombre_mois' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE nombre_mois IS NULL) AS n_missing FROM typed_members
  UNION ALL SELECT 'accords_ald' AS table_name, 'id_adherent_ald' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_adherent_ald IS NULL) AS n_missing FROM typed_agreements
  UNION ALL SELECT 'accords_ald' AS table_name, 'id_beneficiaire_ald' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_beneficiaire_ald IS NULL) AS n_missing FROM typed_agreements
  UNION ALL SELECT 'accords_ald' AS table_name, 'rang_ald' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE rang_ald IS NULL) AS n_missing FROM typed_agreements
  UNION ALL SELECT 'accords_ald' AS table_name, 'code_ald_alc' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE code_ald_alc IS NULL) AS n_missing FROM typed_agreements
  UNION ALL SELECT 'accords_ald' AS table_name, 'date_debut_accord_ald' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_debut_accord_ald IS NULL) AS n_missing FROM typed_agreements
  UNION ALL SELECT 'accords_ald' AS table_name, 'date_fin_accord_ald' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_fin_accord_ald IS NULL) AS n_missing FROM typed_agreements
  UNION ALL SELECT 'prestations' AS table_name, 'id_prestation' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_prestation IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'id_adherent_c' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_adherent_c IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'id_beneficiaire_c' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_beneficiaire_c IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'rang' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE rang IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'date_debut_soin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_debut_soin IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'date_reception' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_reception IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'date_liquidation' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_liquidation IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'date_paiement' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_paiement IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'code_acte' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE code_acte IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'libelle_acte' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE libelle_acte IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'secteur_de_soins' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE secteur_de_soins IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'type_acte' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_acte IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'coeff' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coeff IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'quantite' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE quantite IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'prix_unitaire' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE prix_unitaire IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'taux_remboursement' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE taux_remboursement IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'montant_rembourse' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE montant_rembourse IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'prestations' AS table_name, 'montant_engage' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE montant_engage IS NULL) AS n_missing FROM typed_claims
  UNION ALL SELECT 'delivrances' AS table_name, 'id_delivrance' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_delivrance IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'id_adherent_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_adherent_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'id_beneficiaire_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_beneficiaire_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'rang_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE rang_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'quantite_medic' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE quantite_medic IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'taux_remboursement_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE taux_remboursement_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'prix_unitaire_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE prix_unitaire_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'classe_therapeutique' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE classe_therapeutique IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'type_medicament' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_medicament IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'montant_rembourse_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE montant_rembourse_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'type_acte_m' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_acte_m IS NULL) AS n_missing FROM typed_drugs
  UNION ALL SELECT 'delivrances' AS table_name, 'code_medic' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE code_medic IS NULL) AS n_missing FROM typed_drugs)
SELECT table_name, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_missing AS BIGINT) AS n_missing,
  n_missing / n_rows AS share, n_missing / n_rows > 0.025 AS above_threshold FROM c
