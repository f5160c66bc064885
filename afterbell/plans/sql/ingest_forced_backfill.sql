WITH sound AS (SELECT ticker, dataset FROM ${unit_answers} WHERE NOT fails),
new_prices AS (
    SELECT * FROM ${parse_vendor_prices}
    WHERE ticker IN (SELECT ticker FROM sound WHERE dataset = 'prices')
      AND date BETWEEN DATE '1970-01-01' AND DATE '2026-06-30'
),
new_flows AS (
    SELECT * FROM ${parse_vendor_flows}
    WHERE ticker IN (SELECT ticker FROM sound WHERE dataset = 'flows')
      AND date BETWEEN DATE '1970-01-01' AND DATE '2026-06-30'
),
p AS (FROM new_prices UNION ALL FROM prices ANTI JOIN new_prices USING (ticker, date)),
f AS (FROM new_flows UNION ALL FROM institutional_flows ANTI JOIN new_flows USING (ticker, date))
SELECT ticker, date, p.ticker IS NOT NULL AS has_price, f.ticker IS NOT NULL AS has_flow,
       open, high, low, close, adj_close, volume,
       foreign_net_shares, trust_net_shares, dealer_net_shares
FROM p FULL JOIN f USING (ticker, date)
