SELECT satellite, band, count(*) AS sample_count,
       count(*) FILTER (v * gain + bias < 0 OR v * gain + bias > stretch_max) AS clipped,
       quantile_disc(v, 0.02) AS p02, quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.98) AS p98
FROM {{pixels}} JOIN scenes USING (scene_id) JOIN satellites USING (satellite)
GROUP BY ALL
