WITH imputed AS (
    SELECT
        *,
        coalesce(valid_quantity, median(valid_quantity) OVER (PARTITION BY produit)) AS quantity
    FROM typed_sales
)
SELECT
    id_transaction, date_vente, region, boutique, produit, categorie, prix_unitaire,
    trunc(quantity)::BIGINT AS quantite,
    mode_paiement,
    valid_quantity IS NULL AS quantite_imputee,
    prix_unitaire * quantity AS montant
FROM imputed
