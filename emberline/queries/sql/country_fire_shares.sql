WITH counts AS (
    SELECT country, count(*) AS count_total, count(*) FILTER (is_first) AS count_unique
    FROM (SELECT country, row_order = min(row_order) OVER (PARTITION BY fire_id) AS is_first
          FROM {{numbered_fires}})
    WHERE country IS NOT NULL GROUP BY ALL)
SELECT *, round_even(100 * count_total / sum(count_total) OVER () * 100, 0) / 100 AS percentage_total,
       round_even(100 * count_unique / nullif(sum(count_unique) OVER (), 0) * 100, 0) / 100
           AS percentage_unique,
       round_even(100 * count_unique / count_total * 100, 0) / 100 AS unique_over_total
FROM counts
