-- The no-fire counterpart of each usable dataset row, with the time t drawn for it from seed 0.
SELECT row_order AS id, latitude, longitude, country, firms_sensor,
       'no_fire_' || coalesce(replace(country, ' ', '_'), 'unknown_country') || '_'
           || coalesce(f.thumbnail_file, 'point_' || row_order || '.png') AS thumbnail_file,
       f.t // 1000 * 1000 - 86400000 * (
           30 * (('0x' || draw[1:8])::BIGINT % 13 + 1) + ('0x' || draw[9:16])::BIGINT % 31) AS t
FROM (SELECT *, md5(concat_ws(':', 0, floor(latitude * 1e9)::BIGINT, floor(longitude * 1e9)::BIGINT,
             firms_date, thumbnail_file, satellite_image_source, detecion_source, nth)) AS draw
      FROM {{twinned_features}}) f
