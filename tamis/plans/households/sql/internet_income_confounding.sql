WITH answers AS (
    SELECT milieu, education_chef, region, acces_internet = 'Oui' AS online,
           log10(revenu_mensuel_fcfa) AS income
    FROM household_clean
    WHERE revenu_mensuel_fcfa IS NOT NULL AND acces_internet IS NOT NULL
),
long AS (
    UNPIVOT answers ON milieu, education_chef, region INTO NAME factor VALUE level
),
crude AS (
    SELECT factor, avg(income) FILTER (online) - avg(income) FILTER (NOT online) AS crude_gap
    FROM long GROUP BY factor
),
strata AS (
    SELECT factor, level,
           count(*) FILTER (online) AS n_with, count(*) FILTER (NOT online) AS n_without,
           avg(income) FILTER (online) - avg(income) FILTER (NOT online) AS gap
    FROM long GROUP BY factor, level
)
SELECT
    factor, level, n_with, n_without, gap, crude_gap,
    sum(gap * (n_with + n_without)) OVER whole
        / sum(if(gap IS NULL, NULL, n_with + n_without)) OVER whole AS adjusted_gap,
    coalesce(gap * crude_gap < 0 AND abs(gap) > 1e-9 AND abs(crude_gap) > 1e-9, false) AS is_reversed
FROM strata JOIN crude USING (factor)
WINDOW whole AS (PARTITION BY factor)
