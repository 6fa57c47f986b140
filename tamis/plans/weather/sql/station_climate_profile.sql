WITH calendar AS (
    SELECT
        station,
        (year(max(jour)) - year(min(jour)) + 1)::INT AS n_years,
        unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY))::DATE AS jour
    FROM distinct_readings
    GROUP BY station
)
SELECT
    station,
    month(jour)::INT AS month_no,
    n_years,
    avg(temp) FILTER (temp >= -50) AS mean_temp,
    coalesce(sum(rain), 0) / n_years AS yearly_rain
FROM calendar LEFT JOIN distinct_readings USING (station, jour)
GROUP BY station, month_no, n_years
