SELECT
    id_transaction, date_vente, produit, montant,
    sum(montant) OVER (PARTITION BY produit) AS product_revenue
FROM till_export_clean
QUALIFY product_revenue > 10000000
