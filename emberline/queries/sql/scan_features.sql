SELECT * EXCLUDE (at_time, located, t, day) FROM {{timed_features}}
