SELECT scene_id, satellite FROM {{flat_scenes}} WHERE complete
