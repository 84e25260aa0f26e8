SELECT h::INTEGER AS hour, count(at_time) AS images
FROM range(24) hours(h) LEFT JOIN {{timed_features}} ON hour(at_time) = h GROUP BY ALL
