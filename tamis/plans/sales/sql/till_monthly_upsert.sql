SELECT *
FROM (SELECT * REPLACE (if(isnan(quantite), NULL, quantite) AS quantite) FROM ventes)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY
        recu_le DESC,
        list_count([date_vente, region, boutique, prix_unitaire, quantite::TEXT, mode_paiement])
            DESC,
        date_vente DESC, region DESC, boutique DESC, produit DESC, categorie DESC,
        prix_unitaire DESC, quantite DESC, mode_paiement DESC
)
