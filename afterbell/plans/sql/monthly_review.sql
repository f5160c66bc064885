-- Window means of equal series differ here in their last digits, which must not break a tie.
WITH days AS (SELECT max(date) AS as_of FROM prices GROUP BY last_day(date)),
market AS (SELECT * FROM ${snapshots} WHERE ticker IN ${universe_tickers}),
picks AS (
    SELECT date AS review_date, screen, ticker,
           (row_number() OVER (PARTITION BY date, screen
                               ORDER BY round(score, 12) DESC, ticker))::INT AS place,
           score
    FROM (SELECT date, 'momentum' AS screen, ticker, momentum_score AS score FROM market
          UNION ALL
          SELECT date, 'mean_reversion', ticker, mean_reversion_score FROM market
          WHERE rsi14 < 35 AND close - sma20 <= 1e-9)
    WHERE score IS NOT NULL QUALIFY place <= 10
),
steps AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS review_before FROM days)
SELECT p.*, q.place AS previous_place
FROM picks p JOIN steps ON as_of = p.review_date
LEFT JOIN picks q ON q.review_date = review_before AND q.screen = p.screen AND q.ticker = p.ticker
