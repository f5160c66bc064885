WITH bars AS (
    FROM prices
    JOIN ${simple_moving_averages} USING (ticker, date)
    JOIN ${wilder_rsi} USING (ticker, date)
    JOIN ${flow_streaks} USING (ticker, date)
)
SELECT 'trust_momentum' AS strategy, ticker, date, close
FROM bars SEMI JOIN (FROM ${sma_cross_signals} WHERE direction = 'above') USING (ticker, date)
WHERE trust_streak >= 3
UNION ALL
SELECT 'mean_reversion', ticker, date, close FROM bars WHERE rsi14 < 35 AND NOT close - sma20 > 1e-9
UNION ALL
SELECT 'institutional_buying', ticker, date, close FROM bars
WHERE foreign_streak >= 3 OR trust_streak >= 3
