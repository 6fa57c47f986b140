WITH prices AS (
    SELECT boutique, produit, avg(prix_unitaire) AS mean_price
    FROM till_export_clean
    WHERE boutique IS NOT NULL AND prix_unitaire IS NOT NULL
    GROUP BY ALL
),
shelves AS (
    SELECT boutique, produit, sum(unites)::BIGINT AS units, count(*) AS lots
    FROM stocks
    GROUP BY ALL
)
SELECT
    boutique,
    produit,
    CASE WHEN lots IS NULL THEN 'price_only' WHEN mean_price IS NULL THEN 'stock_only'
         ELSE 'both' END AS origin,
    mean_price,
    units,
    mean_price * units AS stock_value
FROM prices FULL JOIN shelves USING (boutique, produit)
