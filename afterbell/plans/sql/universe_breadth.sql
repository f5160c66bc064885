SELECT as_of, count(*) AS n_members, count(*) FILTER (move > 0) AS advancers,
       count(*) FILTER (move < 0) AS decliners, count(*) FILTER (move = 0) AS unchanged,
       avg(move) AS mean_return
FROM ${daily_returns} JOIN ${report_day} ON date = as_of
WHERE ticker IN ${universe_tickers} GROUP BY as_of
