-- uses: station_hours
SELECT
    ciudad, pais, latitud, longitud, hour_start,
    (epoch_ms(hour_start) - lag(epoch_ms(hour_start)) OVER in_time) // 3600000 AS hours_since_last,
    mean_temperature,
    mean_temperature - lag(mean_temperature) OVER in_time AS jump
FROM station_hours
WINDOW in_time AS (PARTITION BY ciudad, pais, latitud, longitud ORDER BY hour_start)
QUALIFY hours_since_last <= 3 AND round(abs(jump), 9) > 10
