WITH sold AS (
    SELECT date_trunc('week', date_vente)::DATE + 6 AS week_end, sum(montant) AS revenue
    FROM till_export_clean
    GROUP BY week_end
),
calendar AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM sold
),
weeks AS (
    SELECT week_end, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN sold USING (week_end)
)
SELECT
    *,
    100 * (revenue / nullif(lag(revenue) OVER (ORDER BY week_end), 0) - 1) AS change_pct,
    CASE WHEN count(*) OVER recent = 4 THEN avg(revenue) OVER recent END AS mean_4,
    row_number() OVER (ORDER BY revenue DESC, week_end) = 1 AS is_record
FROM weeks
WINDOW recent AS (ORDER BY week_end ROWS 3 PRECEDING)
