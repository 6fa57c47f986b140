WITH winds AS (SELECT station, jour, wind FROM distinct_readings WHERE isfinite(wind)),
stations AS (
    SELECT
        station,
        quantile_cont(wind, 0.25) AS q1,
        quantile_cont(wind, 0.75) AS q3,
        1.5 * (q3 - q1) + 1e-9 AS reach,
        median(wind) AS middle,
        mad(wind) AS spread
    FROM winds
    GROUP BY station
)
SELECT
    station,
    jour,
    wind AS vent_ms,
    wind NOT BETWEEN q1 - reach AND q3 + reach AS tukey_outlier,
    abs(wind - middle) > 3.5 * 1.4826 * spread AS mad_outlier,
    (row_number() OVER (PARTITION BY station ORDER BY wind DESC, jour))::INT AS wind_rank
FROM winds JOIN stations USING (station)
QUALIFY tukey_outlier OR mad_outlier OR wind_rank <= 5
