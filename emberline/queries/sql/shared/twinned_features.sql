-- The usable dataset rows, with what their twins in another dataset share and which repeat each is.
SELECT *, row_number() OVER (PARTITION BY twin ORDER BY row_order) - 1 AS nth
FROM (SELECT *, [(latitude + 0)::TEXT, (longitude + 0)::TEXT, firms_date, thumbnail_file,
                 satellite_image_source, detecion_source] AS twin
      FROM {{usable_features}})
