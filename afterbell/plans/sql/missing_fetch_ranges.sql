WITH wanted AS (
    SELECT ticker, dataset,
           unnest(generate_series(DATE '1970-01-01', DATE '2026-06-30',
                                  INTERVAL 1 DAY))::DATE AS day
    FROM ${universe_marks}
),
missing AS (
    SELECT * FROM wanted
    EXCEPT
    SELECT ticker, dataset, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE
    FROM ingest_log WHERE source = 'vendor' AND status = 'ok'
)
SELECT ticker, dataset, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY ticker, dataset ORDER BY day))::INT AS run
      FROM missing)
GROUP BY ticker, dataset, run
