WITH ema AS (
    WITH series AS (SELECT ticker, date, high AS x, 5 AS n FROM prices) FROM ${exponential_average}
),
rsi AS (
    WITH series AS (SELECT ticker, date, close AS x, 6 AS n FROM prices) FROM ${relative_strength}
)
SELECT ticker, date,
       CASE WHEN count(adj_close) OVER w10 = 10 THEN avg(adj_close) OVER w10 END AS sma_10,
       ema.ema AS ema_5, rsi.rsi AS rsi_6,
       close / nullif(lag(close, 10) OVER w, 0) - 1 AS ret_10,
       CASE WHEN count(volume) OVER w20 = 20 AND min(volume) OVER w20 < max(volume) OVER w20
            THEN (volume - avg(volume) OVER w20) / stddev_samp(volume) OVER w20 END AS volume_z,
       CASE WHEN count(close) OVER w60 = 60
            THEN (close - min(close) OVER w60)
                 / nullif(max(close) OVER w60 - min(close) OVER w60, 0) END AS range_pos,
       close / nullif(max(close) OVER w, 0) - 1 AS drawdown,
       CASE WHEN count(trust_net_shares) OVER w20 = 20
            THEN (sum(trust_net_shares) OVER w20)::BIGINT END AS trust_sum_20,
       dealer_streak, trust_net_shares / nullif(volume, 0) AS trust_vs_vol
FROM prices LEFT JOIN institutional_flows USING (ticker, date)
JOIN ema USING (ticker, date) JOIN rsi USING (ticker, date)
JOIN ${flow_streaks} USING (ticker, date)
WINDOW w AS (PARTITION BY ticker ORDER BY date),
       w10 AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
       w60 AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
