WITH daily AS (
    SELECT *, equity / nullif(lag(equity, 1, 1e7) OVER w, 0) - 1 AS gain,
           equity / greatest(max(equity) OVER w, 1e7) - 1 AS drawdown
    FROM ${run_equity_curves} WINDOW w AS (PARTITION BY run_id ORDER BY date)
),
growth AS (
    SELECT run_id, count(*) AS n_days,
           CASE WHEN min(equity) > 0
                THEN pow(arg_max(equity, date) / 1e7, 252 / count(*)) - 1 END AS cagr,
           CASE WHEN min(equity) > 0
                THEN (avg(gain) - 0.015 / 252) / nullif(stddev_samp(gain), 0) * sqrt(252)
           END AS sharpe,
           least(min(drawdown), 0) AS max_drawdown
    FROM daily GROUP BY run_id
)
SELECT * FROM growth
JOIN (SELECT run_id, avg((pnl > 0)::INT) AS win_rate FROM ${run_round_trips} GROUP BY run_id)
USING (run_id)
JOIN (SELECT run_id, sum(gross) / 1e7 AS turnover, sum(cost) AS total_costs
      FROM ${booked_trades} GROUP BY run_id)
USING (run_id)
