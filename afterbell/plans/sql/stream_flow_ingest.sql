WITH incoming AS ${parse_vendor_flows}
SELECT * FROM incoming
UNION ALL
SELECT * FROM institutional_flows ANTI JOIN incoming USING (ticker, date)
