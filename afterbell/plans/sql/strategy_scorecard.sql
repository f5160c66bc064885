WITH rules(strategy, max_bars, stop_level) AS (
    VALUES ('trust_momentum', 60, 0.880000001::DOUBLE), ('mean_reversion', 10, 0.920000001),
           ('institutional_buying', 20, NULL)
),
entries AS (FROM ${next_open_fills} JOIN rules USING (strategy) WHERE status = 'filled')
SELECT strategy, year(signal_date)::INT AS year, count(*) AS n_trades, count(pnl) AS n_closed,
       count(*) FILTER (reason = 'trailing_stop') AS n_stopped,
       count(*) FILTER (reason = 'delisted') AS n_delisted, avg((pnl > 0)::INT) AS win_rate,
       avg(pnl / (qty * fill_price)) AS mean_net_return, avg(bars_held) AS mean_bars_held,
       sum(costs) AS total_costs
FROM ${followed_trades} GROUP BY ALL
