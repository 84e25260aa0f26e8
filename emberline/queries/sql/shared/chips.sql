-- The requests (points with their scene) that have a chip: its half sides, and the point's and the
-- east edge's offsets from the scene's west edge, all in degrees.
SELECT *, degrees(buffer_m / 6371008.8) AS half_height,
       degrees(asin(least(1, sin(buffer_m / 6371008.8) / cos(radians(latitude))))) AS half_width,
       longitude - west + if(longitude < west, 360, 0) AS eastward,
       east - west + if(east < west, 360, 0) AS scene_width
FROM requests WHERE abs(latitude) + half_height < 90
