SELECT ticker, date,
       CASE WHEN count(volume) OVER w = 60 AND min(volume) OVER w < max(volume) OVER w
            THEN (volume - avg(volume) OVER w) / stddev_samp(volume) OVER w END AS volume_z
FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
