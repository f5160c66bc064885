WITH series AS (SELECT ticker, date, close AS x, unnest([20, 60]) AS n FROM prices)
SELECT ticker, date, max(ema) FILTER (n = 20) AS ema20, max(ema) FILTER (n = 60) AS ema60
FROM ${exponential_average} GROUP BY ALL
