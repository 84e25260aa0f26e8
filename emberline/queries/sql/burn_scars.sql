SELECT scene_id, seed[1] AS first_y, seed[2] AS first_x, count(*) AS pixels,
       min(x) AS x_min, max(x) AS x_max, max(y) AS y_max
FROM {{scar_pixels}} GROUP BY ALL
