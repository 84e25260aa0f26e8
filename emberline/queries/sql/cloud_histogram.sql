WITH clouds AS (SELECT cloud_pct AS v FROM {{timed_features}} WHERE cloud_pct IS NOT NULL),
bins AS (
    SELECT bin, lo + bin * ((hi - lo) / 10) AS bin_start,
           if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS bin_end
    FROM (SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
                 unnest(range(10))::INTEGER AS bin
          FROM clouds HAVING count(*) > 0))
SELECT bin, bin_start, bin_end, count(v) AS images
FROM bins LEFT JOIN clouds ON v >= bin_start AND (v < bin_end OR bin = 9) GROUP BY ALL
