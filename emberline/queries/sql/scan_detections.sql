SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude,
                  if(isnan(brightness), NULL, brightness) AS brightness,
                  if(isnan(background), NULL, background) AS background,
                  if(isnan(scan_km), NULL, scan_km) AS scan_km,
                  if(isnan(track_km), NULL, track_km) AS track_km,
                  if(isnan(frp), NULL, frp) AS frp)
FROM detections
