-- Every detection with its day, its time in epoch milliseconds, and whether it is located.
SELECT *,
       CASE WHEN acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60
            THEN epoch_ms(day) + (acq_time // 100 * 60 + acq_time % 100) * 60000 END AS t
FROM (SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                        if(isnan(longitude), NULL, longitude) AS longitude,
                        if(isnan(frp), NULL, frp) AS frp),
             CASE WHEN regexp_full_match(acq_date, '\d{4}-\d{1,2}-\d{1,2}')
                  THEN try_cast(acq_date AS DATE) END AS day,
             coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located
      FROM detections)
