WITH shops AS (
    SELECT
        boutique,
        count(*) AS n_transactions,
        coalesce(sum(montant), 0) AS revenue,
        avg(montant) AS mean_basket
    FROM till_export_clean
    WHERE boutique IS NOT NULL
    GROUP BY boutique
)
SELECT
    *,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY n_transactions DESC) AS transactions_rank,
    if(mean_basket IS NULL, NULL, rank() OVER (ORDER BY mean_basket DESC NULLS LAST))
        AS basket_rank,
    rank() OVER (ORDER BY revenue) AS rank_from_bottom
FROM shops
