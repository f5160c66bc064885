SELECT ticker, date, CASE WHEN close > previous_close THEN 'up' ELSE 'down' END AS direction,
       previous_close, close, close / previous_close - 1 AS move,
       coalesce(high = low, false) AS locked
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close
      FROM prices WHERE close > 0)
WHERE move >= 0.095 OR move <= -0.095
