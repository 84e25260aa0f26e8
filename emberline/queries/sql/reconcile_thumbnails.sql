SELECT * EXCLUDE (size_bytes, firms_sensor, country) FROM {{kept_log}}
