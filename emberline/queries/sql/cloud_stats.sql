SELECT count(cloud_pct) AS value_count, avg(cloud_pct) AS cloud_mean, stddev_samp(cloud_pct) AS cloud_std,
       cloud_mean - cloud_std AS lower_line, cloud_mean + cloud_std AS upper_line
FROM {{timed_features}}
