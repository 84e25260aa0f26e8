WITH requests AS (SELECT * FROM {{matches}}),
needs AS (
    SELECT *, unnest(range(x_min // 16, x_max // 16 + 1))::INTEGER AS block_x
    FROM (SELECT scene_id, x_min, x_max, unnest(range(y_min // 16, y_max // 16 + 1))::INTEGER AS block_y
          FROM {{chip_windows}})),
wanted AS (
    SELECT scene_id, block_x, block_y, count(*) AS waiting_matches, unnest(['B2', 'B3', 'B4']) AS band
    FROM needs GROUP BY scene_id, block_x, block_y)
SELECT scene_id, block_x, block_y, list(band ORDER BY band) AS missing_bands, waiting_matches
FROM wanted ANTI JOIN scene_blocks USING (scene_id, block_x, block_y, band) GROUP BY ALL
