SELECT ticker, dataset,
       CASE WHEN skipped THEN 'skipped' WHEN fails THEN 'error' ELSE 'ok' END AS status,
       fetch_start AS start_date,
       CASE WHEN status = 'ok'
            THEN len(list_filter(days, lambda d: d BETWEEN fetch_start AND fetch_end))
            ELSE 0 END AS n_rows
FROM ${fetch_plan} JOIN ${unit_answers} USING (ticker, dataset)
