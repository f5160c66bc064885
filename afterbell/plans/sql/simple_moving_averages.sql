SELECT ticker, date,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
       CASE WHEN count(close) OVER w60 = 60 THEN avg(close) OVER w60 END AS sma60
FROM prices
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
       w60 AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
