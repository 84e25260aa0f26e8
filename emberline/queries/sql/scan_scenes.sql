SELECT scene_id, satellite, start_ms AS time_start_ms, cloud,
       [band.id FOR band IN bands] AS band_ids, west, if(isnan(south), NULL, south) AS south,
       east, north
FROM {{flat_scenes}}
