SELECT fire_id, row_order, day, longitude, latitude, country
FROM {{numbered_fires}} QUALIFY row_order = min(row_order) OVER (PARTITION BY fire_id)
