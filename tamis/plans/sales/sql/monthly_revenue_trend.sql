WITH sold AS (
    SELECT
        region, categorie, date_trunc('month', date_vente) AS start,
        count(*) AS n, sum(montant) AS sum
    FROM till_export_clean
    WHERE region IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        region, categorie,
        unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM sold
    GROUP BY region, categorie
),
months AS (
    SELECT
        region,
        categorie,
        last_day(start) AS month_end,
        coalesce(n, 0) AS n_transactions,
        coalesce(sum, 0) AS revenue
    FROM calendar LEFT JOIN sold USING (region, categorie, start)
)
SELECT
    *,
    lag(revenue) OVER so_far AS previous_revenue,
    revenue - previous_revenue AS revenue_change,
    100 * revenue_change / nullif(previous_revenue, 0) AS change_pct,
    sum(revenue) OVER so_far AS cumulative_revenue,
    avg(revenue) OVER so_far AS running_mean
FROM months
WINDOW so_far AS (PARTITION BY region, categorie ORDER BY month_end)
