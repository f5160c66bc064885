WITH stored_prices AS ${ingested_prices},
stored_flows AS ${ingested_flows},
adjusted AS (WITH prices AS (FROM stored_prices) FROM ${adjusted_bars}),
panel AS (
    WITH prices AS (FROM adjusted), institutional_flows AS (FROM stored_flows) FROM ${feature_panel}
)
SELECT ticker, date, given.ticker IS NULL AS is_new, panel.close, panel.adj_close, ret_1, ret_20,
       momentum_score, drawdown, sma60, rsi14, trust_streak, inst_flow_strength
FROM panel LEFT JOIN prices given USING (ticker, date)
