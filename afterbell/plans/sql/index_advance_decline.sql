SELECT *,
       (sum(advancers - decliners) OVER (PARTITION BY list_name ORDER BY date))::BIGINT AS ad_line
FROM (
    SELECT list_name, date, count(*) AS n_members, count(*) FILTER (move > 0) AS advancers,
           count(*) FILTER (move < 0) AS decliners, count(*) FILTER (move = 0) AS unchanged,
           avg(move) AS mean_return
    FROM ${index_members_by_day} JOIN ${daily_returns} USING (ticker, date)
    GROUP BY ALL
)
