WITH logged AS MATERIALIZED (
    SELECT *, detection_id AS id, 'point_' || point_idx || '.png' AS thumbnail_file FROM {{matches}}),
rendered AS MATERIALIZED (
    WITH requests AS (SELECT *, 256 AS cells FROM logged) SELECT id FROM {{thumbnail_sums}})
SELECT * EXCLUDE (satellite, detection_id) FROM (
    WITH requests AS MATERIALIZED (SELECT * FROM logged ANTI JOIN rendered USING (id))
    SELECT * FROM {{mosaics}})
