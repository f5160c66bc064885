WITH holes AS (
    SELECT ticker, date, p.ticker IS NOT NULL AS had_bar, adj_close, volume
    FROM (SELECT ticker, min(date) AS since, max(date) AS until FROM prices GROUP BY ticker)
    JOIN (SELECT DISTINCT date FROM prices) ON date BETWEEN since AND until
    LEFT JOIN prices p USING (ticker, date)
    WHERE close IS NULL
),
answered AS (SELECT * FROM ${exchange_payload_audit} WHERE verdict IN ('ok', 'empty'))
SELECT ticker, date, had_bar,
       CASE WHEN e.close IS NOT NULL THEN 'filled'
            WHEN EXISTS (SELECT 1 FROM answered a WHERE a.ticker = h.ticker
                         AND last_day(a.month_start) = last_day(h.date)) THEN 'no_quote'
            ELSE 'to_fetch' END AS status,
       e.close, coalesce(e.close, h.adj_close) AS adj_close, coalesce(e.volume, h.volume) AS volume
FROM holes h LEFT JOIN ${parse_exchange_months} e USING (ticker, date)
