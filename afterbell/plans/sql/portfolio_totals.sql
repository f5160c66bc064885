SELECT portfolio_id, count(*) AS n_holdings, count(*) FILTER (coalesce(close, 0) = 0) AS n_unpriced,
       coalesce(sum(market_value), 0) AS market_value,
       coalesce(sum(unrealized_pnl), 0) AS unrealized_pnl
FROM ${holdings_valuation} GROUP BY portfolio_id
