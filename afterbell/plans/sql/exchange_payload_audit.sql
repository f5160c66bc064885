WITH findings AS (
    SELECT payload_id, bool_or(width < 7) AS short, bool_or(width <> 9) AS reshaped,
           bool_or(has_close AND (date IS NULL OR close IS NULL OR volume IS NULL)) AS unreadable
    FROM ${exchange_rows} GROUP BY payload_id
)
SELECT payload_id, ticker, month_start,
       CASE WHEN NOT is_json THEN 'not_json' WHEN stat <> 'OK' THEN 'refused'
            WHEN len(data) = 0 THEN 'empty' WHEN short THEN 'short_row'
            WHEN unreadable THEN 'bad_value' ELSE 'ok' END AS verdict,
       CASE WHEN verdict NOT IN ('not_json', 'refused') THEN len(data)::INT END AS n_rows,
       CASE WHEN verdict NOT IN ('not_json', 'refused')
            THEN n_fields <> 9 OR coalesce(reshaped, false) END AS layout_changed
FROM ${exchange_answers} LEFT JOIN findings USING (payload_id)
