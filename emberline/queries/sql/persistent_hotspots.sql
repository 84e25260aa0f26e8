WITH cells AS (
    SELECT floor(latitude * 100)::INTEGER AS cell_y, floor(longitude * 100)::INTEGER AS cell_x,
           count(DISTINCT date_trunc('month', day)) AS active_months, count(*) AS detections
    FROM {{usable_detections}} GROUP BY ALL HAVING active_months >= 6)
SELECT cell_y, cell_x, active_months, detections,
       EXISTS (SELECT 1 FROM exclusion_points b
               WHERE abs(b.latitude) <= 90 AND abs(b.longitude) <= 180 AND {{distance_km}} < 3) AS listed
FROM (SELECT *, (cell_y + 0.5) / 100 AS latitude, (cell_x + 0.5) / 100 AS longitude FROM cells) a
