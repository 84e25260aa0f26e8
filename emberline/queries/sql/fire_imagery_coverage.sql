SELECT country, year, count(*) AS fires, count(*) FILTER (matched > 0) AS imaged_fires,
       sum(matched)::BIGINT AS images, imaged_fires / fires AS imaged_share
FROM (SELECT arg_min(country, id) AS country, year(min(day))::INTEGER AS year,
             count(*) FILTER (id IN (SELECT detection_id FROM {{matches}})) AS matched
      FROM {{detection_fires}} WHERE day >= DATE '2015-07-01' GROUP BY first_id)
GROUP BY country, year
