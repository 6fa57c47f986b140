WITH fenced AS (
    SELECT
        education_chef,
        milieu,
        log10(income) AS x,
        quantile_cont(x, 0.25) OVER box AS q1,
        quantile_cont(x, 0.75) OVER box AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low,
        q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM known_incomes
    WHERE education_chef IS NOT NULL
    WINDOW box AS (PARTITION BY education_chef, milieu)
)
SELECT
    education_chef, milieu, count(*) AS n, q1, median(x) AS median, q3,
    least(min(x) FILTER (x BETWEEN low AND high), q1) AS whisker_low,
    greatest(max(x) FILTER (x BETWEEN low AND high), q3) AS whisker_high,
    count(*) FILTER (x < low) AS n_below,
    count(*) FILTER (x > high) AS n_above
FROM fenced
GROUP BY education_chef, milieu, q1, q3
