-- The channel sums of the requests (with an id and a number of cells a side) that can be rendered.
WITH lines AS (
    SELECT id, scene_id, rgb_bands, gain, bias, stretch_max, cells,
           floor((eastward - half_width + (i + 0.5) * 2 * half_width / cells + 360) % 360
                 / scene_width * grid_size) AS x,
           floor((north - (latitude + half_height - (i + 0.5) * 2 * half_height / cells))
                 / (north - south) * grid_size) AS y
    FROM (SELECT *, unnest(range(cells)) AS i FROM {{chips}}
          WHERE scene_id IN (SELECT scene_id FROM scene_blocks))),
shown AS (
    SELECT id, cells, list_position(rgb_bands, band) AS channel, width * height AS area,
           floor(255 * least(1, greatest(0, (v * gain + bias) / stretch_max)) + 0.5) AS level
    FROM (SELECT * EXCLUDE (y), count(*) AS width FROM lines GROUP BY ALL)
    JOIN (SELECT id, y, count(*) AS height FROM lines GROUP BY ALL) USING (id)
    JOIN {{pixels}} USING (scene_id, x, y)
    WHERE list_contains(rgb_bands, band))
SELECT id,
       (sum(area * level) FILTER (channel = 1))::BIGINT AS red_sum,
       (sum(area * level) FILTER (channel = 2))::BIGINT AS green_sum,
       (sum(area * level) FILTER (channel = 3))::BIGINT AS blue_sum
FROM shown GROUP BY id, cells HAVING sum(area) = 3 * cells * cells
