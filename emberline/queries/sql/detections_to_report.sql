WITH requests AS (SELECT *, point_idx AS id, 256 AS cells FROM {{matches}}),
points AS (SELECT *, 3 AS max_km, 0 AS day_gap FROM requests JOIN {{thumbnail_sums}} USING (id))
SELECT country, count(*) AS count_total, count(*) FILTER (id = first_id) AS count_unique,
       avg(logged_cloud) AS cloud_pct_mean
FROM {{clusters}} GROUP BY ALL
