SELECT ticker, close, ret_1, ret_20, rsi14, above_sma20, momentum_score, foreign_streak
FROM ${feature_snapshot}
WHERE ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'watchlist')
