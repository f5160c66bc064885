-- The stored flows after the default ingest.
WITH incoming AS (
    SELECT v.* FROM ${parse_vendor_flows} v JOIN ${ingest_incremental} USING (ticker)
    WHERE dataset = 'flows' AND status = 'ok' AND date BETWEEN start_date AND DATE '2026-06-30'
)
FROM incoming UNION ALL FROM institutional_flows ANTI JOIN incoming USING (ticker, date)
