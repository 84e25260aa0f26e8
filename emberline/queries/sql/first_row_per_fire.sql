SELECT * EXCLUDE (at_time, located, t, day, fire_id)
FROM {{numbered_fires}} QUALIFY row_order = min(row_order) OVER (PARTITION BY fire_id)
