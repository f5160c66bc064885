SELECT ticker, date,
       CASE WHEN sma20 - sma60 > 1e-9 THEN 'above' WHEN sma20 - sma60 <= 1e-9 THEN 'below'
       END AS direction,
       close, sma20, sma60
FROM prices JOIN ${simple_moving_averages} USING (ticker, date)
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
