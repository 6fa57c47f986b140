SELECT
    ['cell', 'shop', 'product', 'all'][1 + grouping(boutique, produit)] AS level,
    boutique,
    produit,
    coalesce(sum(quantite), 0)::BIGINT AS units,
    coalesce(sum(montant), 0) AS revenue
FROM till_export_clean
WHERE boutique IS NOT NULL
GROUP BY CUBE (boutique, produit)
