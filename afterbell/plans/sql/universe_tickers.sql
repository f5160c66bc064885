-- The entries of the universe list.
SELECT ticker FROM ticker_lists WHERE list_name = 'universe'
