WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM prices GROUP BY date),
expected AS (
    SELECT ticker, date, day_no
    FROM (SELECT ticker, min(date) AS since, max(date) AS until FROM prices GROUP BY ticker)
    JOIN days ON date BETWEEN since AND until
),
missing AS (
    SELECT *, 'prices' AS dataset FROM expected ANTI JOIN prices USING (ticker, date)
    UNION ALL
    SELECT *, 'flows' FROM expected ANTI JOIN institutional_flows USING (ticker, date)
)
SELECT ticker, dataset, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY ticker, dataset ORDER BY date) AS run
      FROM missing)
GROUP BY ticker, dataset, run
