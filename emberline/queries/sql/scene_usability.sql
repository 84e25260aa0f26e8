SELECT satellite, year(epoch_ms(start_ms))::INTEGER AS year, count(*) AS scenes,
       count(*) FILTER (clear) AS clear_scenes, count(*) FILTER (complete) AS complete_scenes,
       count(*) FILTER (clear AND complete) AS matchable_scenes,
       count(*) FILTER (clear AND complete AND NOT displayable) AS unrenderable_scenes
FROM {{flat_scenes}} WHERE start_ms IS NOT NULL GROUP BY ALL
