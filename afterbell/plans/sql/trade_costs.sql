WITH days AS (SELECT DISTINCT date FROM prices)
SELECT trade_id, run_id, gross, gross * 0.001425 * 0.5 AS brokerage,
       CASE side WHEN 'sell' THEN gross * 0.003 ELSE 0 END AS tax, gross * 0.0005 AS slippage,
       cost AS total_cost, cash_flow,
       (SELECT min(date, 2)[2] FROM days WHERE date > trade_date) AS settle_date
FROM ${booked_trades}
