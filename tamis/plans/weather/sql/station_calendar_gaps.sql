SELECT
    station,
    lag(jour) OVER (PARTITION BY station ORDER BY jour) + 1 AS first_absent,
    jour - 1 AS last_absent,
    (jour - first_absent)::INT AS n_days
FROM distinct_readings
QUALIFY n_days > 0
