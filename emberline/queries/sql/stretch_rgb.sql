WITH levels AS (
    SELECT DISTINCT scene_id, block_x, block_y, list_position(rgb_bands, band) AS channel,
           [if(v IS NULL, NULL,
               floor(255 * least(1, greatest(0, (v * gain + bias) / stretch_max)) + 0.5)::INTEGER)
            FOR v IN samples] AS shown
    FROM scene_blocks JOIN scenes USING (scene_id) JOIN satellites USING (satellite))
SELECT scene_id, block_x, block_y, r.shown AS red, g.shown AS green, b.shown AS blue
FROM levels r JOIN levels g USING (scene_id, block_x, block_y)
JOIN levels b USING (scene_id, block_x, block_y)
WHERE r.channel = 1 AND g.channel = 2 AND b.channel = 3
