WITH requests AS (SELECT * FROM {{all_satellite_matches}})
SELECT DISTINCT b.*
FROM scene_blocks b SEMI JOIN (SELECT *, unnest([-360, 0, 360]) AS turn FROM {{chips}}) c
  ON b.scene_id = c.scene_id
 AND 16 * block_x < least(grid_size, (eastward + turn + half_width) / scene_width * grid_size)
 AND 16 * block_x + 16 > greatest(0, (eastward + turn - half_width) / scene_width * grid_size)
 AND eastward + turn - half_width < scene_width
 AND 16 * block_y < least(grid_size, (north - latitude + half_height) / (north - south) * grid_size)
 AND 16 * block_y + 16 > greatest(0, (north - latitude - half_height) / (north - south) * grid_size)
