WITH fires AS MATERIALIZED (
    SELECT negative_id, b.t AS burned
    FROM {{usable_negatives}} a JOIN {{usable_detections}} b
      ON b.latitude BETWEEN a.latitude - 0.03 AND a.latitude + 0.03
    WHERE {{distance_km}} <= 3),
flagged AS (
    SELECT * FROM {{usable_negatives}} n SEMI JOIN fires f
      ON n.negative_id = f.negative_id AND burned >= t - 604800000 AND burned < t + 604800000),
draws AS (
    SELECT negative_id AS id, latitude, longitude, md5('0:' || negative_id || ':' || pair) AS turn,
           t // 1000 * 1000 - 86400000 * (30 * (pair // 31 + 1) + pair % 31) AS drawn
    FROM (SELECT *, unnest(range(13 * 31)) AS pair FROM flagged)),
samples AS (
    SELECT id, latitude, longitude, arg_min(drawn, turn) AS t
    FROM draws ANTI JOIN fires
      ON id = negative_id AND burned >= drawn - 604800000 AND burned < drawn + 604800000
    GROUP BY ALL)
SELECT negative_id, f.latitude, f.longitude, f.image_date AS old_date, s.t IS NOT NULL AS resampled,
       strftime(epoch_ms(s.t), '%Y-%m-%dT%H:%M:%S') AS image_date, scene_id
FROM flagged f LEFT JOIN samples s ON s.id = negative_id
LEFT JOIN (SELECT id, scene_id FROM {{nearest_scenes}}) n ON n.id = negative_id
