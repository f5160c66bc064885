SELECT ticker, date, foreign_net_shares / nullif(volume, 0) AS foreign_vs_vol,
       trust_net_shares / nullif(volume, 0) AS trust_vs_vol,
       dealer_net_shares / nullif(volume, 0) AS dealer_vs_vol
FROM prices LEFT JOIN institutional_flows USING (ticker, date)
