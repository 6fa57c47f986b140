WITH calendar AS (
    SELECT station, unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY))::DATE AS jour
    FROM distinct_readings
    GROUP BY station
),
days AS (
    SELECT * REPLACE (if(temp BETWEEN 0 AND 50, temp, NULL) AS temp)
    FROM calendar LEFT JOIN distinct_readings USING (station, jour)
),
known AS (
    SELECT
        *,
        lead(jour) OVER series - jour AS gap,
        coalesce((lead(value) OVER series - value) / gap, 0) AS slope
    FROM (UNPIVOT days ON temp, humidity INTO NAME measure VALUE value)
    WINDOW series AS (PARTITION BY station, measure ORDER BY jour)
),
filled AS (
    SELECT
        station,
        jour + step::INT AS jour,
        max(value + slope * step) FILTER (measure = 'temp') AS temp_moy_c,
        max(value + slope * step) FILTER (measure = 'humidity') AS humidite_pct
    FROM (SELECT *, unnest(range(least(gap, 6))) AS step FROM known)
    GROUP BY ALL
)
SELECT
    station, jour, temp_moy_c, humidite_pct, rain AS precip_mm, wind AS vent_ms,
    temp IS NULL AS temp_imputee
FROM days LEFT JOIN filled USING (station, jour)
