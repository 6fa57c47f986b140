WITH grouped AS (
    UNPIVOT (SELECT *, 'all' AS "all" FROM known_incomes)
    ON "all", milieu, region, education_chef INTO NAME factor VALUE level
)
SELECT
    factor,
    level,
    count(*) AS n,
    avg(income) AS mean,
    stddev_samp(income) AS sd,
    100 * sd / mean AS cv_pct,
    quantile_cont(income, 0.25) AS q1,
    median(income) AS median,
    quantile_cont(income, 0.75) AS q3,
    q3 - q1 AS iqr,
    mad(income) AS mad,
    CASE WHEN n < 3 THEN NULL WHEN min(income) = max(income) THEN 0 ELSE skewness(income) END
        AS skewness,
    CASE WHEN n < 4 THEN NULL WHEN min(income) = max(income) THEN 0 ELSE kurtosis(income) END
        AS excess_kurtosis
FROM grouped
GROUP BY factor, level
