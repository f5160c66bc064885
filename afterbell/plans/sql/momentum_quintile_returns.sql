WITH ends AS (
    SELECT date, lead(date) OVER (ORDER BY date) AS next_end
    FROM (SELECT max(date) AS date FROM prices GROUP BY last_day(date))
),
ranked AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY date ORDER BY score, ticker) - 1)
              // count(*) OVER (PARTITION BY date) + 1 AS quintile
    FROM (SELECT ticker, date, next_end, adj_close, list_avg([ret_20, ret_60, ret_120]) AS score
          FROM prices JOIN ${bar_returns} USING (ticker, date) JOIN ends USING (date))
    WHERE next_end IS NOT NULL AND adj_close > 0 AND score IS NOT NULL
)
SELECT r.date AS rebalance_date, quintile::INT AS quintile, count(*) AS n_tickers,
       avg(score) AS mean_score, avg(p.adj_close / r.adj_close - 1) AS mean_return
FROM ranked r
ASOF JOIN (FROM prices WHERE adj_close > 0) p ON p.ticker = r.ticker AND r.next_end >= p.date
GROUP BY ALL
