-- The holdings on the one day in the including statement's days(as_of).
WITH marks AS (
    SELECT ticker, list(close ORDER BY date DESC)[2] AS close_before,
           CASE WHEN max(date) = max(as_of) THEN arg_max(close, date)
                ELSE list(close ORDER BY date DESC)[1] END AS mark
    FROM prices JOIN days ON date BETWEEN as_of - 420 AND as_of GROUP BY ticker
)
SELECT portfolio_id, ticker, qty, avg_cost, mark AS close,
       nullif(mark, 0) / nullif(close_before, 0) - 1 AS day_move,
       qty * nullif(mark, 0) AS market_value, market_value - qty * avg_cost AS unrealized_pnl,
       nullif(mark, 0) / nullif(avg_cost, 0) - 1 AS unrealized_pct,
       rsi14, above_sma20, foreign_streak
FROM holdings LEFT JOIN marks USING (ticker) LEFT JOIN ${snapshots} USING (ticker)
