SELECT ticker, date, min(date) FILTER (adj_close > 0) OVER w AS base_date,
       adj_close / arg_min(adj_close, date) FILTER (adj_close > 0) OVER w - 1 AS ret_ytd
FROM prices WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date)
