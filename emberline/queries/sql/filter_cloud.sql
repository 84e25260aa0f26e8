SELECT scene_id, satellite, cloud FROM {{flat_scenes}} WHERE clear
