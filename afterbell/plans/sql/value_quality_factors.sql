WITH ends AS (
    SELECT ticker, date, close FROM prices
    WHERE close > 0 AND date IN (SELECT max(date) FROM prices GROUP BY last_day(date))
),
payouts AS (
    SELECT e.ticker, date, close,
           coalesce(sum(cash) FILTER (date_diff('month', ex_date, date) < 12), 0) AS paid,
           coalesce(sum(cash) FILTER (date_diff('month', ex_date, date) BETWEEN 12 AND 23),
                    0) AS paid_before
    FROM ends e LEFT JOIN ${dividend_events} d ON d.ticker = e.ticker AND ex_date <= date
    GROUP BY ALL
),
listings AS (SELECT ticker, min(date) AS listed_on FROM prices GROUP BY ticker),
quarters AS (
    SELECT a.*, date FROM ends e JOIN company_accounts a
        ON a.ticker = e.ticker AND published_on <= date
       AND date_diff('month', period_end, date) BETWEEN 0 AND 18
    QUALIFY row_number() OVER (PARTITION BY a.ticker, date, last_day(period_end)
                               ORDER BY published_on DESC, filing_id DESC) = 1
),
accounts AS (
    SELECT ticker, date, book_value, if(shares_outstanding > 0, shares_outstanding, NULL) AS shares,
           (SELECT if(count(earnings) = 4, sum(earnings), NULL) FROM quarters o
            WHERE o.ticker = q.ticker AND o.date = q.date
              AND date_diff('month', o.period_end, q.period_end) IN (0, 3, 6, 9)) AS earned
    FROM quarters q QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker, date)
),
measures AS (
    SELECT ticker, date, earned / (shares * close) AS earnings_yield,
           book_value / (shares * close) AS book_yield, paid / close AS dividend_yield,
           if(book_value > 0, earned / book_value, NULL) AS return_on_equity,
           CASE WHEN date_diff('month', listed_on, date) >= 23 THEN
               coalesce(least(paid, paid_before) / nullif(greatest(paid, paid_before), 0), 0)
           END AS payout_steadiness
    FROM payouts JOIN listings USING (ticker) LEFT JOIN accounts USING (ticker, date)
),
scores AS (
    SELECT *, CASE WHEN stddev_samp(x) OVER w >= 1e-12
                   THEN (x - avg(x) OVER w) / stddev_samp(x) OVER w END AS z
    FROM (SELECT *, unnest(range(5)) AS measure,
                 unnest([earnings_yield, book_yield, dividend_yield, return_on_equity,
                         payout_steadiness]) AS x FROM measures)
    WINDOW w AS (PARTITION BY date, measure)
)
SELECT * EXCLUDE (measure, x, z), avg(z) FILTER (measure < 3) AS value_score,
       avg(z) FILTER (measure >= 3) AS quality_score
FROM scores GROUP BY ALL
