SELECT *, (as_of - last_date)::INT AS stale_days, as_of > last_date AS stale
FROM (SELECT dataset, ${report_day} AS as_of, max(end_date) AS last_date,
             sum("rows")::BIGINT AS n_rows
      FROM ingest_log WHERE status = 'ok' GROUP BY dataset)
