WITH cells AS (
    SELECT station, last_day(jour) AS month_end, measure, strftime(jour, 'day_%d') AS day, reading
    FROM distinct_readings AS readings (station, jour, temp_moy_c, humidite_pct, precip_mm, vent_ms)
    UNPIVOT INCLUDE NULLS (reading FOR measure IN (temp_moy_c, humidite_pct, precip_mm, vent_ms))
)
PIVOT cells ON day IN (
    'day_01', 'day_02', 'day_03', 'day_04', 'day_05', 'day_06', 'day_07', 'day_08',
    'day_09', 'day_10', 'day_11', 'day_12', 'day_13', 'day_14', 'day_15', 'day_16',
    'day_17', 'day_18', 'day_19', 'day_20', 'day_21', 'day_22', 'day_23', 'day_24',
    'day_25', 'day_26', 'day_27', 'day_28', 'day_29', 'day_30', 'day_31'
)
USING max(reading)
GROUP BY station, month_end, measure
