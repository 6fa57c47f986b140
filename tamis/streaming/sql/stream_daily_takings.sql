SELECT
    date_vente,
    region,
    count(*) AS n_transactions,
    count(prix_unitaire * valid_quantity) AS n_valued,
    coalesce(sum(prix_unitaire * valid_quantity), 0) AS takings
FROM typed_sales
WHERE date_vente IS NOT NULL AND region IS NOT NULL
GROUP BY date_vente, region
