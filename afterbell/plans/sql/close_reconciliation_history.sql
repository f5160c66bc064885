SELECT ticker, date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (abs(s.close - e.close) <= 1e-6) AS n_equal,
       count(*) FILTER (abs(s.close - e.close) > 1e-6) AS n_differ,
       count(*) FILTER (e.close IS NULL) AS n_only_store,
       count(*) FILTER (s.close IS NULL) AS n_only_exchange,
       max(abs(s.close - e.close)) AS max_difference
FROM (SELECT * FROM prices WHERE close IS NOT NULL) s
FULL JOIN ${parse_exchange_months} e USING (ticker, date)
GROUP BY ALL HAVING count(e.close) > 0
