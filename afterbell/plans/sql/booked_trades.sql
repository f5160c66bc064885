-- The real buys and sells, once each, with their costs.
SELECT DISTINCT *, qty * price AS gross, CASE side WHEN 'buy' THEN qty ELSE -qty END AS shares,
       gross * CASE side WHEN 'buy' THEN 0.0012125 ELSE 0.0042125 END AS cost,
       CASE side WHEN 'buy' THEN -gross ELSE gross END - cost AS cash_flow
FROM trades WHERE side IN ('buy', 'sell') AND qty > 0 AND price > 0
