-- The regime on each of the including statement's days(as_of), from its feature rows in market.
WITH breadth AS (
    SELECT date AS as_of, avg(above_sma20::INT) AS p20, avg(above_sma60::INT) AS p60, count(*) AS n
    FROM market WHERE close <> 0 AND sma20 <> 0 AND sma60 <> 0 GROUP BY date
),
votes AS (
    SELECT *, (p20 >= 0.6)::INT + (p60 >= 0.6)::INT + (middle > 0)::INT AS bull,
           (p20 <= 0.4)::INT + (p60 <= 0.4)::INT + (middle < 0)::INT AS bear
    FROM breadth
    JOIN (SELECT date AS as_of, coalesce(median(ret_20), 0) AS middle FROM market GROUP BY date)
    USING (as_of)
)
SELECT as_of,
       CASE WHEN bull >= 2 THEN 'Bull' WHEN bear >= 2 THEN 'Bear' ELSE 'Neutral' END AS label,
       coalesce(p20, 0) AS pct_above_sma20, coalesce(p60, 0) AS pct_above_sma60,
       coalesce(middle, 0) AS median_ret_20, coalesce(bull, 0) AS bull_signals,
       coalesce(bear, 0) AS bear_signals, coalesce(n, 0) AS breadth_n
FROM days LEFT JOIN votes USING (as_of)
