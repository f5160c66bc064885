WITH latest AS (SELECT * FROM prices QUALIFY date = max(date) OVER (PARTITION BY ticker)),
answered AS (SELECT * FROM ${exchange_payload_audit} WHERE verdict IN ('ok', 'empty'))
SELECT l.ticker, l.date, l.close AS primary_close, e.close AS secondary_close,
       CASE WHEN abs(l.close - e.close) <= 1e-6 THEN 'match'
            WHEN e.close IS NOT NULL THEN 'differs'
            WHEN EXISTS (SELECT 1 FROM answered a WHERE a.ticker = l.ticker
                         AND last_day(a.month_start) = last_day(l.date)) THEN 'no_row'
            ELSE 'unchecked' END AS status
FROM latest l LEFT JOIN ${parse_exchange_months} e USING (ticker, date)
