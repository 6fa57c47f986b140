WITH grouped AS (
    UNPIVOT household_clean
    ON milieu, education_chef, region, acces_internet, sexe_chef INTO NAME factor VALUE level
),
counts AS (
    SELECT factor, level, count(*) AS n, n - count(revenu_mensuel_fcfa) AS n_missing
    FROM grouped
    GROUP BY factor, level
    UNION ALL
    SELECT 'all', 'all', count(*), count(*) - count(revenu_mensuel_fcfa) FROM household_clean
)
SELECT *, 100 * n_missing / nullif(n, 0) AS pct_missing FROM counts
