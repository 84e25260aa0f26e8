SELECT 'no_fire_' || coalesce(replace(country, ' ', '_'), 'unknown_country') || '_'
           || coalesce(thumbnail_file, 'point_' || row_order || '.png') AS negative_file,
       count(*) AS row_count, min(row_order) AS first_row,
       count(DISTINCT (latitude, longitude)) FILTER (located) AS places,
       count(DISTINCT detecion_source) AS sources
FROM {{timed_features}} GROUP BY ALL HAVING row_count > 1
