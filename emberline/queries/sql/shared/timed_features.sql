-- Every dataset row with its time, and whether it is located.
SELECT *, epoch_ms(at_time) AS t, at_time::DATE AS day
FROM (SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                        if(isnan(longitude), NULL, longitude) AS longitude,
                        if(isnan(cloud_pct), NULL, cloud_pct) AS cloud_pct,
                        if(isnan(date_diff_hours), NULL, date_diff_hours) AS date_diff_hours),
             CASE WHEN regexp_full_match(firms_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                  THEN try_cast(firms_date AS TIMESTAMP) END AS at_time,
             coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located
      FROM fire_features)
