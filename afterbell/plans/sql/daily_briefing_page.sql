WITH known AS (FROM prices WHERE date <= DATE '2026-06-14')
SELECT (SELECT max(date) FROM known) AS report_date, section, item, value::DOUBLE AS value FROM (
    WITH prices AS (FROM known),
    checks AS (FROM ${latest_close_validation} WHERE ticker IN ${universe_tickers})
    SELECT 'breadth' AS section, unnest(['advancers', 'decliners']) AS item,
           unnest([coalesce(sum(advancers), 0), coalesce(sum(decliners), 0)]) AS value
    FROM ${universe_breadth}
    UNION ALL
    SELECT 'trust_' || side, ticker, net_shares FROM ${top_institutional_flows}
    WHERE investor = 'trust'
    UNION ALL
    SELECT 'gap', ticker || '/' || dataset, sum(n_days) FROM ${coverage_gaps}
    WHERE ticker IN ${universe_tickers} GROUP BY ALL
    UNION ALL
    SELECT 'validation', status, count(ticker)
    FROM (SELECT unnest(['match', 'differs', 'no_row', 'unchecked']) AS status)
    LEFT JOIN checks USING (status) GROUP BY ALL
    UNION ALL
    SELECT 'mismatch', ticker, primary_close - secondary_close FROM checks
    WHERE status IN ('differs', 'no_row')
)
