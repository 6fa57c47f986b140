WITH sold AS (
    SELECT date_vente AS jour, sum(montant) AS revenue FROM till_export_clean GROUP BY jour
),
calendar AS (
    SELECT unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY))::DATE AS jour FROM sold
),
days AS (SELECT jour, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN sold USING (jour))
SELECT
    *,
    CASE WHEN count(*) OVER short = 7 THEN avg(revenue) OVER short END AS mean_7,
    CASE WHEN count(*) OVER long = 30 THEN avg(revenue) OVER long END AS mean_30
FROM days
WINDOW
    short AS (ORDER BY jour ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
    long AS (ORDER BY jour ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
