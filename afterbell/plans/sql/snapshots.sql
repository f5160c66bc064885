-- The snapshot of each of the including statement's days(as_of). Every lookback is treated as a
-- ticker of its own, so that nothing from before it can leak in.
WITH lookbacks AS (
    SELECT * REPLACE (as_of::VARCHAR || ticker AS ticker)
    FROM (FROM prices LEFT JOIN institutional_flows USING (ticker, date))
    JOIN days ON date BETWEEN as_of - 420 AND as_of
)
SELECT * REPLACE (ticker[11:] AS ticker)
FROM (
    WITH prices AS (SELECT ticker, date, close, adj_close, volume FROM lookbacks),
    institutional_flows AS (
        SELECT ticker, date, foreign_net_shares, trust_net_shares, dealer_net_shares FROM lookbacks
    )
    SELECT * FROM ${feature_panel} WHERE starts_with(ticker, date::VARCHAR)
)
