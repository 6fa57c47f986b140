WITH learned AS (
    SELECT
        quantile_cont(income, 0.25) AS q1,
        quantile_cont(income, 0.75) AS q3,
        quantile_cont(ln(income), 0.25) AS log_q1,
        quantile_cont(ln(income), 0.75) AS log_q3,
        quantile_cont(income, 0.01) AS lowest,
        quantile_cont(income, 0.99) AS highest,
        median(income) AS middle,
        mad(income) AS spread
    FROM known_incomes
)
SELECT
    id_menage,
    income,
    income NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS tukey_outlier,
    ln(income) NOT BETWEEN log_q1 - 1.5 * (log_q3 - log_q1) AND log_q3 + 1.5 * (log_q3 - log_q1)
        AS tukey_log_outlier,
    (income - middle) / (1.4826 * nullif(spread, 0)) AS robust_z,
    coalesce(abs(robust_z) > 3.5, income != middle) AS mad_outlier,
    least(greatest(income, lowest), highest) AS winsorised
FROM known_incomes, learned
