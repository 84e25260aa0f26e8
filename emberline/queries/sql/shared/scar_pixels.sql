-- Every burned sentinel-2 pixel with the first pixel of its scar, as seed [y, x].
WITH RECURSIVE burned AS (
    SELECT scene_id, x, y FROM {{pixels}} JOIN scenes USING (scene_id)
    WHERE satellite = 'sentinel-2' GROUP BY ALL
    HAVING max(v) FILTER (band = 'B8') > 0 AND max(v) FILTER (band = 'B12') > max(v) FILTER (band = 'B8')),
steps AS (SELECT *, x + unnest([-1, 1, 0, 0]) AS from_x, y + unnest([0, 0, -1, 1]) AS from_y FROM burned),
reached(scene_id, x, y, seed_y, seed_x) AS (
    SELECT scene_id, x, y, y, x FROM burned a
    WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.scene_id = a.scene_id
                      AND s.from_x = a.x AND s.from_y = a.y AND s.x + s.y < a.x + a.y)
    UNION
    SELECT s.scene_id, s.x, s.y, seed_y, seed_x
    FROM reached r JOIN steps s ON s.scene_id = r.scene_id AND from_x = r.x AND from_y = r.y)
SELECT scene_id, x, y, min([seed_y, seed_x]) AS seed FROM reached GROUP BY ALL
