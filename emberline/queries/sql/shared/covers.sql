-- Whether the box of scene s holds point p.
p.latitude BETWEEN s.south AND s.north
AND CASE WHEN s.west <= s.east THEN p.longitude BETWEEN s.west AND s.east
         WHEN s.west > s.east THEN p.longitude >= s.west OR p.longitude <= s.east END
