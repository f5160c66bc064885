WITH existing AS (
    SELECT source, dataset, ticker, date, volume, foreign_net_shares FROM raw_archive
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source, dataset, ticker, date)
),
incoming AS (
    SELECT 'vendor' AS source, 'prices' AS dataset, ticker, date, volume,
           NULL::BIGINT AS foreign_net_shares
    FROM ${parse_vendor_prices}
    UNION ALL
    SELECT 'vendor', 'flows', ticker, date, NULL, foreign_net_shares FROM ${parse_vendor_flows}
),
merged AS (
    SELECT *, 'kept' AS fate FROM existing ANTI JOIN incoming USING (source, dataset, ticker, date)
    UNION ALL
    SELECT *, 'replaced' FROM incoming SEMI JOIN existing USING (source, dataset, ticker, date)
    UNION ALL
    SELECT *, 'added' FROM incoming ANTI JOIN existing USING (source, dataset, ticker, date)
)
SELECT source, dataset, year(date)::INT AS year, ticker, count(*) AS n_rows,
       count(*) FILTER (fate = 'replaced') AS n_replaced,
       count(*) FILTER (fate = 'added') AS n_added,
       coalesce(sum(volume), 0)::BIGINT AS volume_sum,
       coalesce(sum(foreign_net_shares), 0)::BIGINT AS foreign_sum
FROM merged GROUP BY ALL
