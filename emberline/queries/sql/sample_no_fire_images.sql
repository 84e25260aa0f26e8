SELECT * FROM {{collected_samples}}
