SELECT * FROM prices LEFT JOIN institutional_flows USING (ticker, date)
WHERE ${report_day} - date BETWEEN 0 AND 420 AND ticker IN ${tracked_tickers}
