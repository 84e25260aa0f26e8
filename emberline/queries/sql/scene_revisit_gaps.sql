SELECT satellite, tile_code, count(*) AS passes, median(gap) AS median_gap_hours,
       max(gap) AS max_gap_hours, count(*) FILTER (gap > 14 * 24) AS long_gaps
FROM (SELECT *, (start_ms - lag(start_ms) OVER (PARTITION BY satellite, tile_code ORDER BY start_ms))
                / 3600000 AS gap
      FROM (SELECT DISTINCT satellite, tile_code, start_ms FROM {{flat_scenes}}
            WHERE clear AND tile_code IS NOT NULL AND start_ms IS NOT NULL))
GROUP BY ALL
