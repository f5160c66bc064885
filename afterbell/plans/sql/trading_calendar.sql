WITH sessions AS (SELECT date, count(*) AS n FROM prices GROUP BY date),
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM prices
)
SELECT date, n IS NOT NULL AS is_trading_day, coalesce(n, 0) AS n_tickers,
       (SELECT max(s.date) FROM sessions s WHERE s.date <= days.date) AS last_trading_day,
       (SELECT max(s.date) FROM sessions s WHERE s.date < days.date) AS previous_trading_day
FROM days LEFT JOIN sessions USING (date)
