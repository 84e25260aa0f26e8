SELECT first_id AS first_row, count(*) OVER fire AS images, row_order AS best_row, thumbnail_file,
       detecion_source, cloud_pct
FROM {{feature_fires}}
WINDOW fire AS (PARTITION BY first_id)
QUALIFY row_number() OVER (
    fire ORDER BY cloud_pct NULLS LAST, abs(date_diff_hours) NULLS LAST, row_order) = 1
