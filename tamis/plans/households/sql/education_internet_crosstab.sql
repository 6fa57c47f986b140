WITH cells AS (
    SELECT milieu, education_chef, acces_internet, count(*) AS households
    FROM household_clean
    WHERE education_chef IS NOT NULL AND acces_internet IS NOT NULL
    GROUP BY ALL
)
SELECT
    milieu,
    education_chef,
    acces_internet,
    coalesce(households, 0) AS n,
    n / in_row AS row_share,
    in_row * in_column / in_area AS expected
FROM (SELECT milieu, education_chef, sum(households) AS in_row FROM cells GROUP BY ALL)
NATURAL JOIN (SELECT milieu, acces_internet, sum(households) AS in_column FROM cells GROUP BY ALL)
NATURAL JOIN (SELECT milieu, sum(households) AS in_area FROM cells GROUP BY ALL)
LEFT JOIN cells USING (milieu, education_chef, acces_internet)
