-- Wilder's RSI of the including statement's series(ticker, date, x, n), bar by bar.
WITH changes AS (
    SELECT *, coalesce(x - lag(x) OVER (PARTITION BY ticker ORDER BY date), 0) AS change FROM series
),
seen AS (
    SELECT *, list(greatest(change, 0)) OVER w AS gains, list(greatest(-change, 0)) OVER w AS losses
    FROM changes WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
smoothed AS (
    SELECT ticker, date, len(gains) >= n AS warm,
           list_reduce(gains, lambda s, v: ((n - 1) * s + v) / n) AS gain,
           list_reduce(losses, lambda s, v: ((n - 1) * s + v) / n) AS loss
    FROM seen
)
SELECT ticker, date, CASE WHEN warm THEN 100 * gain / nullif(gain + loss, 0) END AS rsi
FROM smoothed
