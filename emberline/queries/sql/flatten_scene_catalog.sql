SELECT scene_id, satellite, start_ms AS time_start_ms, {{start_as_text}} AS image_date,
       cloud AS cloud_pct, list_sort(list_distinct(band_ids)) AS band_ids, clear AS is_clear,
       complete AS has_bands, coalesce(west > east, false) AS crosses_antimeridian
FROM {{flat_scenes}}
