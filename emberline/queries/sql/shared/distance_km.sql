-- The great-circle distance between points a and b.
2 * 6371.0088 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))
