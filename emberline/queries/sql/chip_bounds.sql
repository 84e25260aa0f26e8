WITH requests AS (
    SELECT row_order, latitude, longitude, coalesce(buffer_m, 2000) AS buffer_m, 0 AS west, 0 AS east
    FROM {{timed_features}} LEFT JOIN satellites ON satellite = satellite_image_source WHERE located)
SELECT row_order, r.buffer_m,
       c.longitude - half_width + if(c.longitude - half_width < -180, 360, 0) AS west,
       c.latitude - half_height AS south,
       c.longitude + half_width - if(c.longitude + half_width > 180, 360, 0) AS east,
       c.latitude + half_height AS north
FROM requests r LEFT JOIN {{chips}} c USING (row_order)
