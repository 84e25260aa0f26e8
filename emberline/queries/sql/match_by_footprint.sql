WITH pairs AS (
    SELECT detection_id, satellite, scene_id, start_ms, latitude AS y,
           longitude + if(west > east AND longitude < west, 360, 0) AS x
    FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}
    WHERE clear),
corners AS (
    SELECT scene_id, i, corner.lat AS y, corner.lon + if(west > east AND corner.lon < west, 360, 0) AS x
    FROM (SELECT scene_id, west, east, unnest(footprint) AS corner, unnest(range(len(footprint))) AS i
          FROM scenes
          WHERE len(footprint) >= 4
            AND len([c FOR c IN footprint IF NOT isnan(c.lon + c.lat)]) = len(footprint))),
tests AS (
    SELECT detection_id, p.scene_id, b.x - a.x AS dx, b.y - a.y AS dy, p.x - a.x AS px, p.y - a.y AS py,
           (a.y > p.y) <> (b.y > p.y) AND px < py * dx / dy AS crosses,
           least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
           sqrt((px - along * dx) ^ 2 + (py - along * dy) ^ 2) <= 1e-9 AS touches
    FROM pairs p JOIN corners a USING (scene_id)
    JOIN corners b ON b.scene_id = a.scene_id AND b.i = a.i + 1),
verdicts AS (
    SELECT detection_id, scene_id, count(*) FILTER (crosses) % 2 = 1 OR bool_or(touches) AS holds
    FROM tests GROUP BY ALL)
SELECT detection_id, satellite, count(*) AS box_scenes,
       count(*) FILTER (holds IS NOT false) AS ring_scenes,
       first(scene_id ORDER BY start_ms, scene_id) FILTER (holds IS NOT false) AS scene_id
FROM pairs LEFT JOIN verdicts USING (detection_id, scene_id) GROUP BY ALL
