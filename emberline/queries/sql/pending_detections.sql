SELECT run_id, point_idx, detection_id FROM {{pending}}
