SELECT source, dataset, count(*) AS n_rows, count(DISTINCT (ticker, date)) AS n_keys,
       count(DISTINCT ticker) AS n_tickers, count(DISTINCT (ticker, year(date))) AS n_partitions,
       min(date) AS first_date, max(date) AS last_date, dataset IN ('prices', 'flows') AS loadable
FROM raw_archive GROUP BY source, dataset
