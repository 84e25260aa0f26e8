WITH burning AS (
    SELECT DISTINCT scene_id, true AS has_fire,
           floor((longitude - west + if(longitude < west, 360, 0))
                 / (east - west + if(east < west, 360, 0)) * grid_size / 16) AS block_x,
           floor((north - latitude) / (north - south) * grid_size / 16) AS block_y
    FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}})
SELECT scene_id, block_x, block_y, coalesce(has_fire, false) AS has_fire,
       year(epoch_ms(start_ms)) >= 2022 AS held_out
FROM (SELECT scene_id, block_x, block_y FROM scene_blocks
      WHERE band IN ('B2', 'B3', 'B4', 'B8', 'B12') GROUP BY ALL HAVING count(DISTINCT band) = 5)
JOIN {{flat_scenes}} USING (scene_id) LEFT JOIN burning USING (scene_id, block_x, block_y)
WHERE satellite = 'sentinel-2' AND start_ms + west + south + east + north IS NOT NULL
