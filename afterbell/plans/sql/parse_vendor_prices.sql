WITH good AS (SELECT * FROM ${checked_vendor_prices} WHERE good_ticker AND day IS NOT NULL),
raw AS (
    SELECT * FROM good WHERE series = 'raw'
    QUALIFY row_number() OVER (PARTITION BY stock_id, day ORDER BY record_id DESC) = 1
),
adjusted AS (
    SELECT * FROM good WHERE series = 'adjusted'
    QUALIFY row_number() OVER (PARTITION BY stock_id, day, fetch_id ORDER BY record_id DESC) = 1
)
SELECT stock_id AS ticker, day AS date, raw.open, raw.max AS high, raw.min AS low, raw.close,
       coalesce(adjusted.close, raw.close) AS adj_close, raw.trading_volume AS volume
FROM raw LEFT JOIN adjusted USING (stock_id, day, fetch_id)
