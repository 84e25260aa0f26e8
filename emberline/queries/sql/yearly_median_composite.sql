WITH layers AS (
    SELECT tile_code, year(epoch_ms(start_ms))::INTEGER AS year, band, block_x, block_y,
           unnest(range(256)) AS i, unnest(samples) AS v
    FROM (SELECT DISTINCT * FROM scene_blocks) JOIN {{flat_scenes}} USING (scene_id)
    WHERE satellite = 'sentinel-2' AND clear AND band IN ('B4', 'B3', 'B2')
      AND tile_code IS NOT NULL AND start_ms IS NOT NULL)
SELECT * EXCLUDE (i, middle), list(middle ORDER BY i) AS medians
FROM (SELECT * EXCLUDE (v), count(*) AS scenes, median(v::DOUBLE) AS middle FROM layers GROUP BY ALL)
GROUP BY ALL
