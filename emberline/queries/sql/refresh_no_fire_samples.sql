WITH old AS (
    SELECT s.*, twin, nth FROM {{collected_samples}} s JOIN {{twinned_features}} USING (row_order)),
refreshed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY origin, origin_id) AS row_order FROM {{refreshed_dataset}}),
new AS (
    WITH fire_features AS (SELECT * FROM refreshed)
    SELECT s.*, twin, nth, origin, origin_id
    FROM {{collected_samples}} s JOIN {{twinned_features}} USING (row_order))
SELECT coalesce(origin, 'stored') AS origin, coalesce(origin_id, old.row_order) AS origin_id,
       CASE WHEN new.nth IS NULL THEN 'removed' WHEN old.nth IS NULL THEN 'added' ELSE 'kept' END
           AS change,
       old.image_date AS old_date, new.image_date, new.scene_id, new.ok
FROM old FULL JOIN new ON old.twin IS NOT DISTINCT FROM new.twin AND old.nth = new.nth
