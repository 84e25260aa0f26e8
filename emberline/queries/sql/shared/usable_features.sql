-- The dataset rows with a valid place and time.
SELECT * FROM {{timed_features}} WHERE located AND t IS NOT NULL
