SELECT
    station,
    jour,
    if(isnan(temp_moy_c), NULL, temp_moy_c) AS temp,
    if(isnan(humidite_pct), NULL, humidite_pct) AS humidity,
    if(isnan(precip_mm), NULL, precip_mm) AS rain,
    if(isnan(vent_ms), NULL, vent_ms) AS wind,
    count(*) AS copies
FROM meteo
GROUP BY ALL
