WITH calendar AS (
    SELECT station, unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY))::DATE AS jour
    FROM distinct_readings GROUP BY station
),
days AS (
    SELECT station, jour, CASE WHEN temp BETWEEN 0 AND 50 THEN temp END AS reading,
           rain > 0 AND isfinite(rain) AS rained
    FROM calendar LEFT JOIN distinct_readings USING (station, jour)
)
SELECT
    d.station, d.jour, d.reading AS temp_moy_c,
    month(d.jour) BETWEEN 7 AND 10 AS rainy_season,
    max(e.reading) FILTER (e.jour = d.jour - 1) AS temp_yesterday,
    CASE WHEN count(e.reading) FILTER (e.jour >= d.jour - 7) = 7
         THEN avg(e.reading) FILTER (e.jour >= d.jour - 7) END AS temp_mean_7,
    avg(e.reading) FILTER (month(e.jour) = month(d.jour) AND year(e.jour) < year(d.jour))
        AS usual_temp,
    (d.jour - max(e.jour) FILTER (e.rained))::INTEGER AS days_since_rain
FROM days d LEFT JOIN days e ON e.station = d.station AND e.jour < d.jour
GROUP BY d.station, d.jour, d.reading
