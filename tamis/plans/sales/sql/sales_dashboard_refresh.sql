WITH deliveries AS (
    SELECT DISTINCT strftime(recu_le, '%Y-%m') AS delivery FROM ventes
),
known AS (
    SELECT
        *,
        last_day(date_vente) AS month_end,
        prix_unitaire * coalesce(
            valid_quantity, median(valid_quantity) OVER (PARTITION BY delivery, produit)
        ) AS montant
    FROM typed_sales JOIN deliveries ON strftime(first_received, '%Y-%m') <= delivery
)
SELECT
    delivery, region, categorie, month_end,
    count(*) AS n_transactions,
    count(DISTINCT boutique) AS n_shops,
    count(*) FILTER (mode_paiement IN ('Mobile Azuli', 'Mobile Torvo')) AS n_mobile,
    coalesce(sum(montant), 0) AS revenue,
    avg(montant) AS mean_basket,
    lag(coalesce(sum(montant), 0))
        OVER (PARTITION BY region, categorie, month_end ORDER BY delivery) AS revenue_before
FROM known
WHERE region IS NOT NULL AND month_end IS NOT NULL
GROUP BY delivery, region, categorie, month_end
