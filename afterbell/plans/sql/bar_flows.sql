-- One row per bar and investor type, with the day's net shares if there are any.
SELECT ticker, date, volume, unnest(['foreign', 'trust', 'dealer']) AS investor,
       unnest([foreign_net_shares, trust_net_shares, dealer_net_shares]) AS net
FROM prices LEFT JOIN institutional_flows USING (ticker, date)
