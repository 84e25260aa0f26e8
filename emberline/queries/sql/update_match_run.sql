SELECT * FROM {{match_changes}}
