WITH series AS (SELECT ticker, date, close AS x, 14 AS n FROM prices)
SELECT ticker, date, rsi AS rsi14 FROM ${relative_strength}
