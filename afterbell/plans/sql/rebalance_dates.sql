WITH days AS (SELECT DISTINCT date FROM prices),
periods AS (
    SELECT frequency, date_trunc(unit, date)::DATE AS period_start, max(date) AS rebalance_date,
           count(*)::INT AS n_trading_days
    FROM (SELECT date, unnest(['weekly', 'monthly', 'quarterly']) AS frequency,
                 unnest(['week', 'month', 'quarter']) AS unit FROM days)
    GROUP BY ALL
)
SELECT frequency, period_start, rebalance_date,
       (SELECT min(date) FROM days WHERE date > rebalance_date) AS fill_date, n_trading_days
FROM periods
