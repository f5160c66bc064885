SELECT ticker, date, count(*) OVER (PARTITION BY ticker) AS n_bars, close, sma20, rsi14, drawdown
FROM prices
JOIN ${simple_moving_averages} USING (ticker, date)
JOIN ${wilder_rsi} USING (ticker, date)
JOIN ${drawdown_from_peak} USING (ticker, date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
