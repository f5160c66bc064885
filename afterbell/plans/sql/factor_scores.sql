WITH swings AS (
    SELECT ticker, date,
           CASE WHEN count(move) OVER w = 20 THEN stddev_samp(move) OVER w END AS swing
    FROM ${daily_returns} WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
),
scores AS (
    SELECT *, CASE WHEN stddev_samp(x) OVER w >= 1e-12
                   THEN (x - avg(x) OVER w) / stddev_samp(x) OVER w END AS z
    FROM (SELECT ticker, date, unnest(['momentum', 'reversion', 'volatility', 'flow']) AS factor,
                 unnest([momentum_score, mean_reversion_score, swing, inst_flow_strength]) AS x
          FROM ${feature_panel} JOIN swings USING (ticker, date))
    WINDOW w AS (PARTITION BY date, factor)
)
SELECT ticker, date, max(z) FILTER (factor = 'momentum') AS momentum_z,
       max(z) FILTER (factor = 'reversion') AS reversion_z,
       max(z) FILTER (factor = 'volatility') AS volatility_z,
       max(z) FILTER (factor = 'flow') AS flow_z
FROM scores GROUP BY ALL
