WITH market AS (SELECT * FROM ${feature_panel} WHERE ticker IN ${universe_tickers}),
days AS (SELECT DISTINCT date AS as_of FROM market)
SELECT as_of AS date, * EXCLUDE (as_of) FROM ${regimes}
