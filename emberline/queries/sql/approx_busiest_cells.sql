SELECT floor(latitude * 10)::INTEGER AS cell_y, floor(longitude * 10)::INTEGER AS cell_x,
       count(*) AS estimated_detections
FROM {{timed_detections}} WHERE located GROUP BY cell_y, cell_x
QUALIFY count(*) >= 0.001::DOUBLE * sum(count(*)) OVER ()
