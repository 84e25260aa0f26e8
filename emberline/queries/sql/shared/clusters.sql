-- The points (id, coordinates, day, max_km, day_gap), each with the smallest id that it is linked to.
WITH RECURSIVE pairs AS (
    SELECT a.max_km, a.id AS one, b.id AS other
    FROM (SELECT *, day + unnest(range(day_gap + 1))::INTEGER AS other_day FROM points) a
    JOIN points b ON a.other_day = b.day AND a.max_km = b.max_km
    WHERE {{distance_km}} <= a.max_km),
links AS (SELECT * FROM pairs UNION ALL SELECT max_km, other, one FROM pairs),
reached(max_km, id, seed) AS (
    SELECT max_km, one, one FROM links GROUP BY ALL HAVING min(other) = one
    UNION
    SELECT r.max_km, other, seed FROM reached r JOIN links l ON r.id = l.one AND r.max_km = l.max_km
    WHERE other > seed)
SELECT * FROM points
JOIN (SELECT max_km, id, min(seed) AS first_id FROM reached GROUP BY ALL) USING (max_km, id)
