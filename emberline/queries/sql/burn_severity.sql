WITH ratios AS (
    SELECT scene_id, tile_code, start_ms, x, y,
           (max(v) FILTER (band = 'B8') - max(v) FILTER (band = 'B12')) / sum(v) AS ratio
    FROM {{pixels}} JOIN {{flat_scenes}} USING (scene_id)
    WHERE satellite = 'sentinel-2' AND clear AND band IN ('B8', 'B12') AND v > 0
    GROUP BY ALL HAVING count(*) = 2),
falls AS (
    SELECT a.scene_id, x, y, b.ratio - a.ratio AS severity
    FROM ratios a JOIN ratios b USING (tile_code, x, y)
    WHERE (a.start_ms - b.start_ms) / 86400000 BETWEEN 30 AND 420
    QUALIFY row_number() OVER (PARTITION BY a.scene_id, x, y ORDER BY b.start_ms DESC, b.scene_id) = 1)
SELECT scene_id, block_x, block_y, [found[i] FOR i IN range(256)] AS severities,
       compared_pixels, burned_pixels
FROM (SELECT scene_id, x // 16 AS block_x, y // 16 AS block_y,
             map_from_entries(list({'key': (y % 16 * 16 + x % 16)::BIGINT, 'value': severity})) AS found,
             count(*)::INTEGER AS compared_pixels, count_if(severity >= 0.27)::INTEGER AS burned_pixels
      FROM falls GROUP BY ALL)
