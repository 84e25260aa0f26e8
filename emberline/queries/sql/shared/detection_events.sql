-- The usable detections, each with the smallest id of its multi-day event.
WITH points AS (SELECT *, detection_id AS id, 3 AS max_km, 1 AS day_gap FROM {{usable_detections}})
SELECT * FROM {{clusters}}
