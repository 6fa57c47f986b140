SELECT
    income,
    count(*) AS n,
    (sum(count(*)) OVER (ORDER BY income))::BIGINT AS n_at_most,
    n_at_most / sum(count(*)) OVER () AS cumulative_share
FROM known_incomes
GROUP BY income
