WITH learned AS (
    SELECT
        avg(income) AS mean,
        min(income) AS lowest,
        median(income) AS middle,
        max(income) - lowest AS span,
        if(span > 0, stddev_pop(income), 1) AS sd_population,
        if(span > 0, stddev_samp(income), 1) AS sd_sample,
        quantile_cont(income, 0.75) - quantile_cont(income, 0.25) AS iqr
    FROM known_incomes
)
SELECT
    id_menage,
    income,
    (income - mean) / sd_population AS z_population,
    (income - mean) / sd_sample AS z_sample,
    (income - lowest) / if(span > 0, span, 1) AS min_max,
    (income - middle) / if(iqr > 0, iqr, 1) AS robust
FROM known_incomes, learned
