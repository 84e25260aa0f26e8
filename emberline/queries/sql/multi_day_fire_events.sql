SELECT first_id AS event_id, min(day) AS first_day, max(day) AS last_day, count(*) AS detections,
       list_sort(list(DISTINCT country)) AS countries
FROM {{detection_events}} GROUP BY ALL
