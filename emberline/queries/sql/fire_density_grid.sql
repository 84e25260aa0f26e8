SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, count(*) AS detections,
       count(DISTINCT day) AS fire_days, max(day) AS last_day, sum(frp) AS total_frp
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM {{usable_detections}}) GROUP BY ALL
