SELECT dimension, bucket, count(*) AS images, count(*) FILTER (id = first_id) AS fires,
       avg(cloud_pct) FILTER (id = first_id) AS fire_cloud_mean
FROM (SELECT *, unnest(['year', 'month', 'hour', 'sensor', 'satellite']) AS dimension,
             unnest([year(at_time)::VARCHAR, month(at_time)::VARCHAR, hour(at_time)::VARCHAR,
                     firms_sensor, satellite_image_source]) AS bucket
      FROM {{feature_fires}})
WHERE bucket IS NOT NULL GROUP BY ALL
