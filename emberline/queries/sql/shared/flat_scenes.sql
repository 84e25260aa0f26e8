-- The scenes of known satellites, with their start, cloud, bands and satellite settings.
SELECT *, has_no_filter OR coalesce(cloud < 85, false) AS clear,
       list_has_all(band_ids, required_bands) AS complete,
       list_has_all(band_ids, rgb_bands) AS displayable
FROM (SELECT * REPLACE (if(isnan(west), NULL, west) AS west, if(isnan(east), NULL, east) AS east,
                        if(isnan(north), NULL, north) AS north),
             time_start AS start_ms,
             if(isnan(cloudy_pixel_percentage), NULL, cloudy_pixel_percentage) AS logged_cloud,
             CASE cloud_property WHEN 'cloudy_pixel_percentage' THEN logged_cloud
                  WHEN 'cloud_cover' THEN if(isnan(cloud_cover), NULL, cloud_cover) END AS cloud,
             coalesce(cloud_property, '') NOT IN ('cloudy_pixel_percentage', 'cloud_cover')
                 AS has_no_filter,
             [band.id FOR band IN coalesce(bands, []) IF band.id IS NOT NULL] AS band_ids
      FROM (SELECT *, properties.* FROM scenes) JOIN satellites USING (satellite))
