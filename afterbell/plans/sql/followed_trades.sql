-- The exit and profit of each of the including statement's entries: filled orders with their
-- max_bars and stop_level.
WITH bars AS (
    SELECT ticker, date, open, a.close, a.adj_close, adj_factor
    FROM prices JOIN ${dividend_adjusted_prices} a USING (ticker, date)
),
paths AS (
    SELECT e.*, date, row_number() OVER w AS step, first(adj_factor) OVER w AS fill_factor,
           coalesce(adj_close > 0 AND adj_close <= stop_level * max(adj_close) OVER w,
                    false) AS stopped
    FROM entries e JOIN bars b ON b.ticker = e.ticker AND date >= fill_date
    WINDOW w AS (PARTITION BY strategy, e.ticker, signal_date ORDER BY date)
),
ends AS (
    SELECT *, stopped OR step = max_bars AS triggered FROM paths
    WINDOW w AS (PARTITION BY strategy, ticker, signal_date)
    QUALIFY step = coalesce(min(step) FILTER (stopped OR step = max_bars) OVER w, max(step) OVER w)
),
sellable AS (
    FROM bars ANTI JOIN (FROM ${price_limit_days} WHERE locked AND direction = 'down')
    USING (ticker, date) WHERE open > 0
),
delisted AS (
    SELECT ticker, max(date) AS date, arg_max(close, date) FILTER (close > 0) AS close,
           arg_max(adj_factor, date) AS adj_factor
    FROM bars GROUP BY ticker HAVING max(date) < (SELECT max(date) - 30 FROM prices)
),
sold AS (
    SELECT e.* EXCLUDE (date), coalesce(s.date, d.date) AS exit_date,
           coalesce(s.open, d.close) AS exit_price,
           CASE WHEN s.date IS NOT NULL THEN if(stopped, 'trailing_stop', 'holding_days')
                WHEN d.date IS NOT NULL THEN 'delisted' ELSE 'open' END AS reason,
           qty * exit_price * coalesce(s.adj_factor, d.adj_factor) / fill_factor AS proceeds
    FROM ends e ASOF LEFT JOIN sellable s ON s.ticker = e.ticker AND e.date < s.date
    LEFT JOIN delisted d ON d.ticker = e.ticker
)
SELECT strategy, ticker, signal_date, fill_date, fill_price, qty, exit_date, exit_price, reason,
       0.9957875 * proceeds - 1.0012125 * qty * fill_price AS pnl,
       0.0012125 * qty * fill_price + coalesce(0.0042125 * proceeds, 0) AS costs,
       if(reason = 'open', NULL, step) AS bars_held
FROM sold
