SELECT row_order, day, fire_id FROM {{numbered_fires}}
