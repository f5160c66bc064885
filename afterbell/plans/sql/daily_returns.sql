-- Each bar's return on the bar before it, where both adjusted closes are above 0.
SELECT ticker, date,
       CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
            THEN adj_close / lag(adj_close) OVER w - 1 END AS move
FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
