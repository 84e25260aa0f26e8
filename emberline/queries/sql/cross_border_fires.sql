WITH parts AS (
    SELECT first_id, year(day)::INTEGER AS year, country, count(*) AS n
    FROM {{detection_fires}} GROUP BY ALL)
SELECT a.year, a.country AS country_a, b.country AS country_b, count(*) AS shared_fires,
       sum(a.n)::BIGINT AS detections_a, sum(b.n)::BIGINT AS detections_b
FROM parts a JOIN parts b ON a.first_id = b.first_id AND a.country < b.country GROUP BY ALL
