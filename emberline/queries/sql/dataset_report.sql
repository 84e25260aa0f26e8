SELECT unnest(['images_count', 'cloud_pct_mean', 'cloud_pct_std', 'unique_wildfires']) AS metric,
       unnest([count(*), round_even(avg(cloud_pct) * 1000, 0) / 1000,
               round_even(stddev_samp(cloud_pct) * 1000, 0) / 1000, count(DISTINCT fire_id)]) AS value
FROM {{numbered_fires}}
