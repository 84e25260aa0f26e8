SELECT hour::INTEGER AS hour,
       count(*) FILTER (firms_sensor = 'modis') AS modis,
       count(*) FILTER (firms_sensor = 'viirs-snpp') AS viirs_snpp,
       count(*) FILTER (firms_sensor = 'viirs-jpss1') AS viirs_jpss1
FROM range(24) hours(hour) LEFT JOIN detections ON acq_time // 100 = hour AND acq_time >= 0
GROUP BY ALL
