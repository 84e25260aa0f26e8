WITH members AS (SELECT * FROM {{detection_events}}),
origins AS (
    SELECT * FROM members WINDOW event AS (PARTITION BY first_id)
    QUALIFY row_number() OVER (event ORDER BY t, id) = 1 AND max(day) OVER event > day),
traced AS (
    SELECT first_id AS event_id, b.day, {{distance_km}} AS km,
           [floor(b.latitude * 100), floor(b.longitude * 100)] AS cell,
           min(b.day) OVER (PARTITION BY first_id, cell) AS reached_on
    FROM origins a JOIN members b USING (first_id))
SELECT event_id, day, detections, new_cells, (sum(new_cells) OVER so_far)::BIGINT AS total_cells,
       max(km) OVER so_far AS reach_km
FROM (SELECT event_id, day, count(*) AS detections, max(km) AS km,
             count(DISTINCT cell) FILTER (reached_on = day) AS new_cells
      FROM traced GROUP BY event_id, day)
WINDOW so_far AS (PARTITION BY event_id ORDER BY day)
