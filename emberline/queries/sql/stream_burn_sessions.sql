WITH marked AS (
    SELECT floor(latitude * 10)::INTEGER AS cell_y, floor(longitude * 10)::INTEGER AS cell_x, t, frp,
           t - lag(t) OVER (PARTITION BY cell_y, cell_x ORDER BY t) > 86400000 AS after_gap
    FROM {{usable_detections}} WHERE epoch_us(landed_at) - t * 1000 BETWEEN 0 AND 72 * 3600000000)
SELECT cell_y, cell_x, epoch_ms(min(t)) AS first_seen, epoch_ms(max(t)) AS last_seen,
       count(*) AS detections, max(frp) AS max_frp
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cell_y, cell_x ORDER BY t) AS spell
      FROM marked)
GROUP BY cell_y, cell_x, spell
