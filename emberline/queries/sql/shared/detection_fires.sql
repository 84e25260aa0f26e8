-- The usable detections, each with the smallest id of its daily fire.
WITH points AS (SELECT *, detection_id AS id, 3 AS max_km, 0 AS day_gap FROM {{usable_detections}})
SELECT * FROM {{clusters}}
