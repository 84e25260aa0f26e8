WITH burned AS MATERIALIZED (SELECT * FROM {{scar_pixels}}),
scars AS (
    SELECT scene_id, seed, year(epoch_ms(start_ms)) AS year, count(*) AS pixels
    FROM burned JOIN {{flat_scenes}} USING (scene_id)
    WHERE NOT isnan(west + south + east + north) GROUP BY ALL),
seen AS (
    SELECT scene_id, firms_sensor,
           floor((longitude - west + if(longitude < west, 360, 0))
                 / (east - west + if(east < west, 360, 0)) * grid_size) AS x,
           floor((north - latitude) / (north - south) * grid_size) AS y
    FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}),
hit AS (
    SELECT scene_id, seed, firms_sensor, count(*) AS n
    FROM seen JOIN burned USING (scene_id, x, y) GROUP BY ALL)
SELECT firms_sensor, (2 ^ floor(log2(pixels)))::BIGINT AS min_pixels, count(*) AS scars,
       count(n) AS seen_scars, count(n) / count(*) AS seen_share, coalesce(sum(n), 0)::BIGINT AS hits
FROM scars
JOIN (VALUES ('modis', 2000), ('viirs-snpp', 2012), ('viirs-jpss1', 2018))
     sensors(firms_sensor, first_year) ON year >= first_year
LEFT JOIN hit USING (scene_id, seed, firms_sensor)
GROUP BY ALL
