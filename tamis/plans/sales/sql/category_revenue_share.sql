WITH totals AS (
    SELECT
        categorie,
        count(*) AS n_transactions,
        coalesce(sum(montant), 0) AS revenue,
        median(montant) AS median_basket
    FROM till_export_clean
    GROUP BY categorie
)
SELECT
    *,
    round_even(100 * revenue / nullif(sum(revenue) OVER (), 0), 1) AS pct_revenue,
    format('{:,}', round_even(revenue, 0)::BIGINT) AS revenue_label
FROM totals
