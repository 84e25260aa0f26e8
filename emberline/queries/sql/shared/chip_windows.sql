-- The pixels that each chip spans, cut to the grid.
SELECT *,
       greatest(0, floor((eastward - half_width) / scene_width * grid_size))::INTEGER AS x_min,
       least(grid_size - 1, floor((eastward + half_width) / scene_width * grid_size))::INTEGER AS x_max,
       greatest(0, floor((north - (latitude + half_height)) / (north - south) * grid_size))::INTEGER
           AS y_min,
       least(grid_size - 1,
             floor((north - (latitude - half_height)) / (north - south) * grid_size))::INTEGER AS y_max
FROM {{chips}}
