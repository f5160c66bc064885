SELECT dataset, record_id, fetch_id, stock_id, date AS date_text,
       NOT good_ticker AS bad_ticker, day IS NULL AS bad_date
FROM (SELECT 'prices' AS dataset, * FROM ${checked_vendor_prices}
      UNION ALL BY NAME
      SELECT 'flows' AS dataset, * FROM ${checked_vendor_flows})
WHERE bad_ticker OR bad_date
