SELECT date_trunc('hour', epoch_ms(t)) AS hour_start, firms_sensor,
       count(*) FILTER (epoch_us(landed_at) <= (t + 86400000) * 1000) AS on_time,
       count(*) FILTER (epoch_us(landed_at) > (t + 86400000) * 1000) AS late
FROM {{timed_detections}} WHERE t IS NOT NULL GROUP BY ALL
