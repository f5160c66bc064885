-- The bars with the adjusted close that dividends imply in place of the stored one.
SELECT p.* REPLACE (a.adj_close AS adj_close)
FROM prices p JOIN ${dividend_adjusted_prices} a USING (ticker, date)
