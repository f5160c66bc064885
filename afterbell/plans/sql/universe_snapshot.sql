-- The report day's features of the universe.
SELECT * FROM ${feature_snapshot} WHERE ticker IN ${universe_tickers}
