WITH points AS (
    SELECT log10(income) AS x, log10(depenses_mensuelles_fcfa) AS y
    FROM known_incomes
    WHERE depenses_mensuelles_fcfa IS NOT NULL
),
extent AS (
    SELECT min(x) AS x_low, max(x) - x_low AS x_span, min(y) AS y_low, max(y) - y_low AS y_span
    FROM points
),
placed AS (
    SELECT
        *,
        coalesce((x - x_low) / nullif(x_span, 0), 0) * 35 AS u,
        coalesce((y - y_low) / nullif(y_span, 0), 0) * 20 AS v,
        round_even(u, 0) AS u1,
        round_even(v, 0) AS v1,
        least(floor(u), 34) + 0.5 AS u2,
        least(floor(v), 19) + 0.5 AS v2,
        (u - u1) ^ 2 + 3 * (v - v1) ^ 2 < (u - u2) ^ 2 + 3 * (v - v2) ^ 2 AS whole
    FROM points, extent
)
SELECT
    (2 * if(whole, u1, u2))::INT AS cell_u,
    (2 * if(whole, v1, v2))::INT AS cell_v,
    x_low + if(whole, u1, u2) / 35 * x_span AS log_income,
    y_low + if(whole, v1, v2) / 20 * y_span AS log_spending,
    count(*) AS n
FROM placed
GROUP BY ALL
