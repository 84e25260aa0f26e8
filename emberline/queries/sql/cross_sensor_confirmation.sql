WITH usable AS (SELECT * FROM {{usable_detections}}),
witnesses AS (
    SELECT a.detection_id, b.firms_sensor AS witness, {{distance_km}} AS km,
           abs(b.t - a.t) // 60000 AS minutes
    FROM usable a JOIN usable b ON b.t BETWEEN a.t - 36000000 AND a.t + 36000000
    WHERE a.firms_sensor = 'modis' AND witness IN ('viirs-snpp', 'viirs-jpss1') AND km <= 3)
SELECT detection_id, count(*) FILTER (witness = 'viirs-snpp') AS snpp_witnesses,
       count(*) FILTER (witness = 'viirs-jpss1') AS jpss1_witnesses,
       min(km) AS nearest_km, min(minutes) AS nearest_minutes
FROM usable LEFT JOIN witnesses USING (detection_id) WHERE firms_sensor = 'modis' GROUP BY ALL
