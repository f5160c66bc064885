SELECT ticker, date,
       adj_close / nullif(lag(adj_close, 1) OVER w, 0) - 1 AS ret_1,
       adj_close / nullif(lag(adj_close, 5) OVER w, 0) - 1 AS ret_5,
       adj_close / nullif(lag(adj_close, 20) OVER w, 0) - 1 AS ret_20,
       adj_close / nullif(lag(adj_close, 60) OVER w, 0) - 1 AS ret_60,
       adj_close / nullif(lag(adj_close, 120) OVER w, 0) - 1 AS ret_120
FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
