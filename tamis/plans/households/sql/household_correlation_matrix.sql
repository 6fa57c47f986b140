WITH cells AS (
    UNPIVOT household_clean
    ON revenu_mensuel_fcfa, depenses_mensuelles_fcfa, taille_menage, age_chef
    INTO NAME name VALUE value
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (id_menage)
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW
        by_x AS (PARTITION BY column_a, column_b ORDER BY x),
        by_y AS (PARTITION BY column_a, column_b ORDER BY y)
),
names AS (
    SELECT unnest(['revenu_mensuel_fcfa', 'depenses_mensuelles_fcfa', 'taille_menage', 'age_chef'])
)
SELECT
    column_a,
    column_b,
    count(x) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM (SELECT * FROM names AS a (column_a), names AS b (column_b))
LEFT JOIN ranked USING (column_a, column_b)
GROUP BY column_a, column_b
