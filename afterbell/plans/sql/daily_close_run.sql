WITH units AS ${ingest_incremental},
stored_prices AS ${ingested_prices},
stored_flows AS ${ingested_flows},
days AS (SELECT max(date) AS as_of FROM stored_prices WHERE date <= DATE '2026-06-30')
SELECT (SELECT as_of FROM days) AS report_date, * FROM (
    WITH prices AS (FROM stored_prices), institutional_flows AS (FROM stored_flows),
    market AS (SELECT * FROM ${snapshots} WHERE ticker IN ${universe_tickers})
    SELECT side AS kind, ticker AS item, ret_1 AS value FROM ${movers}
    UNION ALL
    SELECT 'regime', label, median_ret_20 FROM ${regimes}
    UNION ALL
    SELECT 'portfolio', portfolio_id::VARCHAR, coalesce(sum(unrealized_pnl), 0)
    FROM ${valued_holdings} GROUP BY portfolio_id
    UNION ALL
    SELECT 'ingest_error', ticker || '/' || dataset, NULL FROM units WHERE status = 'error'
)
