WITH moves AS (SELECT * FROM ${daily_returns} WHERE move IS NOT NULL)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
            THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 60
