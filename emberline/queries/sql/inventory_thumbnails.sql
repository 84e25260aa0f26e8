SELECT * FROM {{thumbnails}}
