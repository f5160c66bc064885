SELECT ticker, dataset, mark, coalesce(mark >= DATE '2026-06-30', false) AS skipped,
       CASE WHEN NOT skipped THEN greatest(DATE '2026-06-30' - 1825, mark + 1) END AS fetch_start,
       CASE WHEN NOT skipped THEN DATE '2026-06-30' END AS fetch_end
FROM ${universe_marks}
