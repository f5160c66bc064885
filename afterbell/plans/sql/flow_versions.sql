-- Net shares per ticker, date and fetch.
SELECT stock_id AS ticker, day AS date, fetch_id,
       coalesce(sum(buy - sell) FILTER (name IN ('Foreign_Investor', 'Foreign_Dealer_Self')),
                0)::BIGINT AS foreign_net_shares,
       coalesce(sum(buy - sell) FILTER (name = 'Investment_Trust'), 0)::BIGINT AS trust_net_shares,
       coalesce(sum(buy - sell) FILTER (name IN ('Dealer_self', 'Dealer_Hedging')),
                0)::BIGINT AS dealer_net_shares
FROM ${checked_vendor_flows}
WHERE good_ticker AND day IS NOT NULL
GROUP BY stock_id, day, fetch_id
