WITH winners AS (
    SELECT * FROM raw_archive
    QUALIFY row_number() OVER (PARTITION BY dataset, ticker, date
                               ORDER BY source DESC, row_id DESC) = 1
)
SELECT 'prices' AS table_name, ticker, date, source, open, high, low, close, adj_close, volume
FROM winners WHERE dataset = 'prices'
UNION ALL BY NAME
SELECT 'institutional_flows' AS table_name, ticker, date, source,
       foreign_net_shares, trust_net_shares, dealer_net_shares
FROM winners WHERE dataset = 'flows'
