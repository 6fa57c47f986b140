WITH answers AS (
    UNPIVOT menages
    ON region, milieu, sexe_chef, education_chef, acces_electricite, acces_internet,
       utilise_mobile_money
    INTO NAME column_name VALUE level
),
counts AS (SELECT column_name, level, count(*) AS n FROM answers GROUP BY ALL)
SELECT
    *,
    n / sum(n) OVER (PARTITION BY column_name) AS share,
    count(*) OVER (PARTITION BY column_name) AS n_levels,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS frequency_rank
FROM counts
