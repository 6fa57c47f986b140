WITH summary AS (
    SELECT
        region,
        count(*) AS n_transactions,
        coalesce(sum(montant), 0) AS revenue,
        avg(montant) AS mean_basket,
        median(montant) AS median_basket,
        count(DISTINCT boutique) AS n_shops
    FROM till_export_clean
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT
    region,
    CASE WHEN zone IS NULL THEN 'sales_only' WHEN revenue IS NULL THEN 'list_only' ELSE 'both' END
        AS origin,
    zone, superficie_km2, n_transactions, revenue, mean_basket, median_basket, n_shops
FROM summary FULL JOIN regions_ref USING (region)
