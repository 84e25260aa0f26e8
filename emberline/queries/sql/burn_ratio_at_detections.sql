WITH points AS (
    SELECT detection_id, scene_id, grid_size,
           floor((longitude - west + if(longitude < west, 360, 0))
                 / (east - west + if(east < west, 360, 0)) * grid_size)::INTEGER AS x,
           floor((north - latitude) / (north - south) * grid_size)::INTEGER AS y
    FROM {{matches}}),
bands AS (
    SELECT scene_id, x, y, max(v) FILTER (band = 'B4') AS b4, max(v) FILTER (band = 'B8') AS b8,
           max(v) FILTER (band = 'B12') AS b12
    FROM {{pixels}} GROUP BY ALL)
SELECT detection_id, scene_id, x AS pixel_x, y AS pixel_y,
       (b8 - b12) / nullif(b8 + b12, 0) AS burn_ratio, (b8 - b4) / nullif(b8 + b4, 0) AS vegetation_ratio
FROM points JOIN bands USING (scene_id, x, y)
WHERE b4 + b8 + b12 IS NOT NULL AND x < grid_size AND y < grid_size
