SELECT *, CASE WHEN coalesce(list_type, '') NOT IN ('static', 'index_constituents', 'watchlist')
               THEN 'unknown_type'
               WHEN n_invalid > 0 THEN 'bad_ticker'
               WHEN list_type = 'static' AND n_valid = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM (
    SELECT list_name,
           CASE WHEN count(list_type) = count(*) AND count(DISTINCT list_type) = 1
                THEN min(list_type) END AS list_type,
           count(DISTINCT ticker) FILTER (regexp_full_match(ticker, '[0-9]{4}')) AS n_valid,
           count(DISTINCT ticker) FILTER (NOT regexp_full_match(ticker, '[0-9]{4}')) AS n_invalid
    FROM ticker_lists GROUP BY list_name
)
