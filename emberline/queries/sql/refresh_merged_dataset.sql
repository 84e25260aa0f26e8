SELECT * FROM {{refreshed_dataset}}
