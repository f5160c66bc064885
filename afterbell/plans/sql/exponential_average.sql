-- The exponential average of the including statement's series(ticker, date, x, n), bar by bar.
WITH numbered AS (
    SELECT *, 2 / (n + 1) AS a, row_number() OVER (PARTITION BY ticker, n ORDER BY date) AS bar
    FROM series
),
seen AS (
    SELECT *, list({y: x, bar: bar}) FILTER (x IS NOT NULL)
              OVER (PARTITION BY ticker, n ORDER BY date) AS so_far
    FROM numbered
)
SELECT ticker, date, n,
       CASE WHEN x IS NOT NULL AND len(so_far) >= n THEN
           list_reduce(so_far, lambda s, v: {
               y: (pow(1 - a, v.bar - s.bar) * s.y + a * v.y) / (pow(1 - a, v.bar - s.bar) + a),
               bar: v.bar
           }).y
       END AS ema
FROM seen
