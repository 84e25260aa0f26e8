-- The logged no-fire samples with a valid place and time.
SELECT *, epoch_ms(try_cast(image_date AS TIMESTAMP)) AS t
FROM no_fire_log
WHERE regexp_full_match(image_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
  AND t IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
