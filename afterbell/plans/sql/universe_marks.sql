-- The last successfully fetched day of each valid universe ticker and dataset.
WITH units AS (
    SELECT DISTINCT ticker, unnest(['prices', 'flows']) AS dataset FROM ticker_lists
    WHERE list_name = 'universe' AND regexp_full_match(ticker, '[0-9]{4}')
)
SELECT *, (SELECT max(end_date) FROM ingest_log l
           WHERE source = 'vendor' AND status = 'ok'
             AND l.ticker = u.ticker AND l.dataset = u.dataset) AS mark
FROM units u
