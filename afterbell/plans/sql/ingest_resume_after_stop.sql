WITH units AS ${unit_answers},
legs AS (
    SELECT *, mark AS reached, DATE '2025-12-31' AS end_date FROM units
    UNION ALL
    SELECT *, CASE WHEN fails THEN mark ELSE greatest(mark, DATE '2025-12-31') END,
           DATE '2026-06-30'
    FROM units
),
logged AS (
    SELECT 'vendor' AS source, dataset, ticker, start_date, end_date,
           CASE WHEN fails THEN 0
                ELSE len(list_filter(days, lambda d: d BETWEEN start_date AND end_date))
           END AS n_rows,
           CASE WHEN fails THEN 'error' ELSE 'ok' END AS status
    FROM (SELECT *, greatest(DATE '1970-01-01', reached + 1) AS start_date FROM legs)
    WHERE reached IS NULL OR reached < end_date
)
SELECT * FROM logged
UNION ALL
SELECT source, dataset, ticker, start_date, end_date, "rows", status
FROM ingest_log ANTI JOIN logged USING (source, dataset, ticker, start_date, end_date)
