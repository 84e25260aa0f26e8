WITH points AS (
    SELECT *, row_order AS id, unnest([1, 3, 5, 10]) AS max_km, 0 AS day_gap FROM {{usable_features}})
SELECT max_km, count(size) AS fires, count(*) FILTER (size = 1) AS single_row_fires,
       coalesce(max(size), 0) AS largest_fire_rows
FROM (SELECT unnest([1, 3, 5, 10]) AS max_km)
LEFT JOIN (SELECT max_km, first_id, count(*) AS size FROM {{clusters}} GROUP BY ALL) USING (max_km)
GROUP BY ALL
