SELECT ticker, date, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
       adj_close / nullif(peak, 0) - 1 AS drawdown
FROM prices
