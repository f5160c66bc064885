WITH balances AS (
    SELECT *,
           sum(shares) OVER (PARTITION BY run_id, ticker ORDER BY trade_date, trade_id) = 0 AS flat
    FROM ${booked_trades}
),
numbered AS (
    SELECT *, 1 - flat::INT + sum(flat::INT)
              OVER (PARTITION BY run_id, ticker ORDER BY trade_date, trade_id) AS trip
    FROM balances
)
SELECT run_id, ticker, trip::INT AS trip_no, min(trade_date) AS opened_at,
       max(trade_date) FILTER (flat) AS closed_at, count(*) AS n_trades, sum(cost) AS costs,
       CASE WHEN bool_or(flat) THEN sum(cash_flow) END AS pnl
FROM numbered GROUP BY ALL
