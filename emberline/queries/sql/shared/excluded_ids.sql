-- The detections within 3 km of an exclusion point. Over that distance, the ellipsoid's two radii of
-- curvature at the mean latitude are exact to well within a millimetre, away from the poles.
SELECT detection_id FROM (
    SELECT detection_id, radians(d.latitude - e.latitude) AS northward,
           radians((d.longitude - e.longitude + 540) % 360 - 180) AS eastward,
           radians(d.latitude + e.latitude) / 2 AS middle,
           1 - 0.00669437999014 * sin(middle) ^ 2 AS w
    FROM {{timed_detections}} d JOIN exclusion_points e
      ON d.latitude BETWEEN e.latitude - 0.03 AND e.latitude + 0.03
    WHERE located AND abs(e.latitude) <= 90 AND abs(e.longitude) <= 180)
WHERE 6378.137 * sqrt((northward * (1 - 0.00669437999014)) ^ 2 / w ^ 3
                      + (eastward * cos(middle)) ^ 2 / w) < 3
