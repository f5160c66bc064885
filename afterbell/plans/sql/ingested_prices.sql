-- The stored prices after the default ingest.
WITH incoming AS (
    SELECT v.* FROM ${parse_vendor_prices} v JOIN ${ingest_incremental} USING (ticker)
    WHERE dataset = 'prices' AND status = 'ok' AND date BETWEEN start_date AND DATE '2026-06-30'
)
FROM incoming UNION ALL FROM prices ANTI JOIN incoming USING (ticker, date)
