WITH known AS (SELECT milieu, education_chef, revenu_mensuel_fcfa AS x FROM household_clean),
treated AS (
    SELECT 'deletion' AS method, milieu, x FROM known
    UNION ALL
    SELECT 'mean', milieu, coalesce(x, avg(x) OVER ()) FROM known
    UNION ALL
    SELECT 'median', milieu, coalesce(x, median(x) OVER ()) FROM known
    UNION ALL
    SELECT 'group_median', milieu, coalesce(
        x, median(x) FILTER (education_chef IS NOT NULL) OVER (PARTITION BY milieu, education_chef)
    )
    FROM known
),
grouped AS (
    SELECT method, 'milieu' AS factor, milieu AS level, x FROM treated
    UNION ALL
    SELECT method, 'all', 'all', x FROM treated
    UNION ALL
    SELECT unnest(['deletion', 'mean', 'median', 'group_median']), 'all', 'all', NULL
)
SELECT method, factor, level, count(x) AS n, avg(x) AS mean, median(x) AS median, stddev(x) AS sd
FROM grouped
GROUP BY method, factor, level
