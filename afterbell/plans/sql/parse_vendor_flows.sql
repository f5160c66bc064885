SELECT * EXCLUDE (fetch_id) FROM ${flow_versions}
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ticker, date)
