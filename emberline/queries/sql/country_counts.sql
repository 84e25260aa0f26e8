SELECT country, count(*) AS images, row_number() OVER (ORDER BY images DESC, country)::INTEGER AS position
FROM fire_features WHERE country IS NOT NULL GROUP BY country
