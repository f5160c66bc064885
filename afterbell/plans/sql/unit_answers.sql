-- Per universe ticker and dataset: its mark, whether it fails, and the days the vendor has for it.
WITH parsed AS (
    SELECT 'prices' AS dataset, ticker, date FROM ${parse_vendor_prices}
    UNION ALL
    SELECT 'flows', ticker, date FROM ${parse_vendor_flows}
),
undated AS (SELECT * FROM ${vendor_record_quarantine} WHERE bad_date)
SELECT u.*,
       EXISTS (SELECT 1 FROM undated q
               WHERE q.stock_id = u.ticker AND q.dataset = u.dataset) AS fails,
       coalesce(days, []) AS days
FROM ${universe_marks} u
LEFT JOIN (SELECT ticker, dataset, list(date) AS days FROM parsed GROUP BY ALL)
USING (ticker, dataset)
