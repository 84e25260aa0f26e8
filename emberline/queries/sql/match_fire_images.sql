SELECT * FROM {{logged_matches}}
