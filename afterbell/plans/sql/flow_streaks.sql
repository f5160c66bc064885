WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, investor ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, investor, way ORDER BY date) AS run
    FROM (SELECT *, sign(coalesce(net, 0)) AS way FROM ${bar_flows})
),
streaks AS (
    SELECT *, way * row_number() OVER (PARTITION BY ticker, investor, way, run ORDER BY date) AS n
    FROM runs
)
SELECT ticker, date, max(n) FILTER (investor = 'foreign') AS foreign_streak,
       max(n) FILTER (investor = 'trust') AS trust_streak,
       max(n) FILTER (investor = 'dealer') AS dealer_streak
FROM streaks GROUP BY ALL
