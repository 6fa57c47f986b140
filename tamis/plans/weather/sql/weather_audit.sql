SELECT
    station,
    min(jour) AS first_day,
    max(jour) AS last_day,
    count(*) AS n_days,
    max(jour) - min(jour) + 1 - n_days AS n_absent,
    sum(copies - 1)::BIGINT AS n_repeated,
    n_days - count(temp) AS n_temp_missing,
    n_days - count(humidity) AS n_humidity_missing,
    n_days - count(rain) AS n_rain_missing,
    n_days - count(wind) AS n_wind_missing,
    count(*) FILTER (temp < 0 OR temp > 50) AS n_temp_impossible
FROM distinct_readings
GROUP BY station
