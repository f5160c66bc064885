WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM ${return_correlations} WHERE correlation >= 0.6
),
reached(ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM prices
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE here = ticker) AS n_links
FROM reached GROUP BY ticker
