SELECT ticker, date,
       CASE WHEN count(close) OVER w = 252 THEN max(close) OVER w END AS high_252,
       CASE WHEN count(close) OVER w = 252 THEN min(close) OVER w END AS low_252,
       (close - low_252) / nullif(high_252 - low_252, 0) AS range_pos
FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING)
