WITH incoming AS ${parse_vendor_prices}
SELECT *, 'kept' AS outcome FROM prices ANTI JOIN incoming USING (ticker, date)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN prices USING (ticker, date)
UNION ALL
SELECT *, 'same' FROM (FROM incoming INTERSECT FROM prices)
UNION ALL
SELECT *, 'restated' FROM (FROM incoming EXCEPT FROM prices) SEMI JOIN prices USING (ticker, date)
