SELECT source, dataset, ticker, min(start_date) AS first_date, max(end_date) AS last_date,
       sum("rows")::BIGINT AS n_rows
FROM ingest_log WHERE status = 'ok' GROUP BY ALL
