-- The usable dataset rows, each with the first row of its fire.
WITH points AS (SELECT *, row_order AS id, 3 AS max_km, 0 AS day_gap FROM {{usable_features}})
SELECT * FROM {{clusters}}
