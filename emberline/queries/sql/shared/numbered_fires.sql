-- Every dataset row with its fire id.
SELECT f.*, coalesce(fire_id, -1) AS fire_id
FROM {{timed_features}} f
LEFT JOIN (SELECT row_order, dense_rank() OVER (ORDER BY day, first_id) - 1 AS fire_id
           FROM {{feature_fires}}) USING (row_order)
