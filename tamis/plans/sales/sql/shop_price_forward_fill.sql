WITH observed AS (
    SELECT boutique, produit, date_vente AS seen, avg(prix_unitaire) AS price
    FROM till_export_clean
    WHERE boutique IS NOT NULL AND date_vente IS NOT NULL AND prix_unitaire IS NOT NULL
    GROUP BY ALL
),
offered AS (
    SELECT *, seen + unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS jour
    FROM (SELECT *, max(seen) OVER (PARTITION BY boutique, produit) AS last_seen FROM observed)
)
SELECT
    boutique, produit, jour,
    arg_max(price, seen) AS price,
    (jour - max(seen))::INT AS days_carried
FROM offered
WHERE jour <= last_seen
GROUP BY boutique, produit, jour
