WITH readings AS (
    SELECT ticker, date, close, adj_close, volume, ret_1, ret_20, ret_60, ret_120, sma20, sma60,
           rsi14, volume_z, range_pos, drawdown, foreign_net_shares AS foreign_net,
           trust_net_shares AS trust_net, dealer_net_shares AS dealer_net,
           foreign_streak, trust_streak, dealer_streak, foreign_sum_5, trust_sum_5,
           CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS mean_volume,
           CASE WHEN count(volume) OVER w5 = 5 THEN sum(volume) OVER w5 END AS week_volume
    FROM prices LEFT JOIN institutional_flows USING (ticker, date)
    JOIN ${simple_moving_averages} USING (ticker, date)
    JOIN ${bar_returns} USING (ticker, date)
    JOIN ${wilder_rsi} USING (ticker, date)
    JOIN ${volume_zscore} USING (ticker, date)
    JOIN ${range_position} USING (ticker, date)
    JOIN ${drawdown_from_peak} USING (ticker, date)
    JOIN ${flow_sums} USING (ticker, date)
    JOIN ${flow_streaks} USING (ticker, date)
    WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
           w5 AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
),
carried AS (
    SELECT ticker, date,
           last_value(COLUMNS(* EXCLUDE (ticker, date)) IGNORE NULLS)
               OVER (PARTITION BY ticker ORDER BY date)
    FROM readings
)
SELECT ticker, date, close, adj_close, volume, ret_1, ret_20, ret_60, ret_120, sma20, sma60,
       nullif(close, 0) / nullif(sma20, 0) - 1 AS dist_sma20, rsi14,
       nullif(volume, 0) / nullif(mean_volume, 0) AS vol_ratio, volume_z, range_pos, drawdown,
       foreign_net, trust_net, dealer_net, foreign_streak, trust_streak, dealer_streak,
       foreign_sum_5, trust_sum_5,
       (coalesce(foreign_sum_5, 0) + coalesce(trust_sum_5, 0))
           / nullif(week_volume, 0) AS inst_flow_strength,
       list_avg([ret_20, ret_60, ret_120]) AS momentum_score,
       nullif(sma20, 0) / nullif(close, 0) - 1 AS mean_reversion_score,
       nullif(close, 0) - nullif(sma20, 0) > 1e-9 AS above_sma20,
       nullif(close, 0) - nullif(sma60, 0) > 1e-9 AS above_sma60
FROM carried
