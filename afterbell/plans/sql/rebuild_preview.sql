WITH sides AS (
    SELECT * EXCLUDE (source), false AS in_store FROM ${rebuild_store}
    UNION ALL BY NAME
    SELECT *, 'prices' AS table_name, true AS in_store FROM prices
    UNION ALL BY NAME
    SELECT *, 'institutional_flows' AS table_name, true AS in_store FROM institutional_flows
),
versions AS (
    SELECT * EXCLUDE (in_store), bool_or(in_store) AS kept, bool_or(NOT in_store) AS archived
    FROM sides GROUP BY ALL
),
days AS (
    SELECT table_name, ticker, date, count(*) AS n_versions, bool_or(kept) AS kept,
           bool_or(archived) AS archived
    FROM versions GROUP BY ALL
)
SELECT replace(table_name, 'institutional_', '') AS dataset, ticker, year(date)::INT AS year,
       count(*) FILTER (kept AND archived AND n_versions = 1) AS n_confirmed,
       count(*) FILTER (n_versions = 2) AS n_changed,
       count(*) FILTER (NOT archived) AS n_unarchived, count(*) FILTER (NOT kept) AS n_added
FROM days GROUP BY ALL
