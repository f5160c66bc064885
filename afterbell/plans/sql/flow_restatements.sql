SELECT ticker, date, fetch_id, lag(fetch_id) OVER w AS previous_fetch_id,
       foreign_net_shares - lag(foreign_net_shares) OVER w AS foreign_change,
       trust_net_shares - lag(trust_net_shares) OVER w AS trust_change,
       dealer_net_shares - lag(dealer_net_shares) OVER w AS dealer_change
FROM ${flow_versions}
WINDOW w AS (PARTITION BY ticker, date ORDER BY fetch_id)
QUALIFY foreign_change <> 0 OR trust_change <> 0 OR dealer_change <> 0
