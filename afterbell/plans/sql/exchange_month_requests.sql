WITH months AS (
    SELECT ticker, unnest(generate_series(date_trunc('month', min(date)),
                                          date_trunc('month', max(date)),
                                          INTERVAL 1 MONTH))::DATE AS month_start
    FROM prices GROUP BY ticker
)
SELECT ticker, month_start,
       (SELECT count(*) FROM prices p
        WHERE p.ticker = m.ticker AND date_trunc('month', p.date) = m.month_start) AS n_bars,
       (SELECT count(DISTINCT payload_id) FROM exchange_months e
        WHERE e.ticker = m.ticker
          AND date_trunc('month', e.month_start) = m.month_start) AS n_payloads
FROM months m
