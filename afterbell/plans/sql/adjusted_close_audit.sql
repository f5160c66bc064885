WITH implied AS (
    SELECT ticker, date, abs(adj_factor / lag(adj_factor) OVER w - 1) > 1e-12 AS ex_dividend,
           CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
                THEN adj_close / lag(adj_close) OVER w - 1 END AS implied_return,
           close / lag(close) OVER w - 1 AS raw_return
    FROM ${dividend_adjusted_prices} WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, move AS stored_return, implied_return, ex_dividend,
       CASE WHEN NOT ex_dividend THEN 'no_notice'
            WHEN abs(move - raw_return) <= 0.001 THEN 'not_adjusted' ELSE 'other_factor'
       END AS cause
FROM ${daily_returns} JOIN implied USING (ticker, date)
WHERE abs(move - implied_return) > 0.001
