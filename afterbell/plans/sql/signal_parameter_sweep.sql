WITH bars AS (
    SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar,
           CASE WHEN open > 0 AND close > 0 AND adj_close > 0
                THEN open * adj_close / close END AS opening
    FROM prices
),
means AS (
    SELECT ticker, bar, n, CASE WHEN count(close) OVER w = n THEN avg(close) OVER w END AS mean
    FROM (SELECT *, unnest([5, 10, 20, 40, 60, 120]) AS n FROM bars)
    WINDOW w AS (PARTITION BY ticker, n ORDER BY bar ROWS n - 1 PRECEDING)
),
crossings AS (
    SELECT ticker, bar, f.n AS fast, s.n AS slow, f.mean - s.mean > 1e-9 AS ahead
    FROM means f JOIN means s USING (ticker, bar) WHERE f.n <= 20 AND s.n >= 40
    QUALIFY ahead AND NOT lag(ahead) OVER (PARTITION BY ticker, f.n, s.n ORDER BY bar)
),
grid AS (
    SELECT *, unnest([5, 20, 60]) AS horizon
    FROM (SELECT *, unnest([40, 60, 120]) AS slow FROM (SELECT unnest([5, 10, 20]) AS fast))
),
outcomes AS (
    SELECT fast, slow, horizon, sold.opening / bought.opening - 1 AS gain
    FROM grid LEFT JOIN crossings c USING (fast, slow)
    LEFT JOIN bars bought ON bought.ticker = c.ticker AND bought.bar = c.bar + 1
    LEFT JOIN bars sold ON sold.ticker = c.ticker AND sold.bar = c.bar + horizon + 1
)
SELECT fast, slow, horizon, count(gain) AS n_signals, avg(gain) AS mean_return,
       avg((gain > 1e-9)::INT) AS win_rate
FROM outcomes GROUP BY ALL
