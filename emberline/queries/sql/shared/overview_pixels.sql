-- Every pixel that has a sample, of every overview from 0, the scene itself, to the scene's highest.
SELECT scene_id, band, overview::INTEGER AS overview, x >> overview AS x, y >> overview AS y,
       count(*) AS samples, avg(v) AS mean
FROM {{pixels}} JOIN scenes USING (scene_id)
JOIN range(28) levels(overview) ON overview <= 1 OR (8::BIGINT << overview) < grid_size
WHERE least(x, y) >= 0 AND greatest(x, y) < grid_size
GROUP BY 1, 2, 3, 4, 5
