-- Tickers that are held, watched or in the universe.
SELECT ticker FROM holdings
UNION
SELECT ticker FROM ticker_lists WHERE list_name IN ('universe', 'watchlist')
