-- The believable dividend events, with their price factors.
WITH latest AS (
    SELECT ticker, ex_date, coalesce(cash_dividend, 0) AS cash, coalesce(stock_ratio, 0) AS ratio
    FROM dividends WHERE ex_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY record_id DESC) = 1
),
priced AS (
    SELECT ticker, ex_date, cash, ratio, max(date) AS last_bar,
           arg_max(close, date) FILTER (close > 0 AND date < ex_date) AS price
    FROM latest JOIN prices USING (ticker) GROUP BY ALL
)
SELECT ticker, ex_date, cash, (price - cash) / (price * (1 + ratio)) AS factor
FROM priced WHERE cash >= 0 AND ratio >= 0 AND cash < price AND ex_date <= last_bar
