SELECT satellite, tile_code, time_start_ms, ids[1] AS scene_id, published_at,
       list_sort(ids[2:]) AS replaced_ids
FROM (SELECT satellite, tile_code, properties.time_start AS time_start_ms,
             list(scene_id ORDER BY s.published_at DESC, scene_id DESC) AS ids,
             max(s.published_at) AS published_at
      FROM scenes s WHERE tile_code IS NOT NULL AND time_start_ms IS NOT NULL GROUP BY ALL)
