WITH placed AS (
    SELECT scene_id, band, overview, (x // 16)::INTEGER AS block_x, (y // 16)::INTEGER AS block_y,
           y % 16 * 16 + x % 16 AS i, samples, mean
    FROM {{overview_pixels}} WHERE overview > 0)
SELECT scene_id, band, overview, block_x, block_y,
       list(coalesce(samples, 0) ORDER BY i) AS counts, list(mean ORDER BY i) AS means
FROM (SELECT *, unnest(range(256)) AS i
      FROM (SELECT DISTINCT scene_id, band, overview, block_x, block_y FROM placed))
LEFT JOIN placed USING (scene_id, band, overview, block_x, block_y, i)
GROUP BY ALL
