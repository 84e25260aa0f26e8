SELECT month(at_time)::INTEGER AS month, count(*) AS images
FROM {{timed_features}} WHERE at_time IS NOT NULL GROUP BY ALL
