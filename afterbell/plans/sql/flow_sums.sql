WITH sums AS (
    SELECT *, CASE WHEN count(net) OVER w = 5 THEN (sum(net) OVER w)::BIGINT END AS total
    FROM ${bar_flows} WINDOW w AS (PARTITION BY ticker, investor ORDER BY date ROWS 4 PRECEDING)
)
SELECT ticker, date, max(total) FILTER (investor = 'foreign') AS foreign_sum_5,
       max(total) FILTER (investor = 'trust') AS trust_sum_5,
       max(total) FILTER (investor = 'dealer') AS dealer_sum_5
FROM sums GROUP BY ALL
