WITH booked AS ${booked_trades},
run_days AS (
    SELECT run_id, date
    FROM (SELECT run_id, min(trade_date) AS since, max(trade_date) AS until
          FROM booked GROUP BY run_id)
    JOIN (SELECT DISTINCT date FROM prices) ON date BETWEEN since AND until
),
books AS (
    SELECT run_id, date, ticker, sum(shares) AS held, sum(cash_flow) AS cash_flow
    FROM run_days JOIN booked USING (run_id) WHERE trade_date <= date GROUP BY ALL
)
SELECT run_id, b.date, 1e7 + sum(cash_flow) AS cash,
       coalesce(sum(held * close), 0) AS market_value, cash + market_value AS equity
FROM books b
ASOF LEFT JOIN (FROM prices WHERE close > 0) p ON p.ticker = b.ticker AND b.date >= p.date
GROUP BY run_id, b.date
