-- The exit of each of the including statement's
-- entries(strategy, ticker, signal_date, max_bars, stop_level).
WITH paths AS (
    SELECT e.*, date, adj_close, row_number() OVER w AS step, max(adj_close) OVER w AS peak,
           lead(date) OVER w AS next_date,
           lead(open * adj_close / close) OVER w
               / first(open * adj_close / close) OVER w - 1 AS gain
    FROM entries e JOIN prices p ON p.ticker = e.ticker AND date > signal_date
    WHERE open > 0 AND close > 0 AND adj_close > 0
    WINDOW w AS (PARTITION BY strategy, e.ticker, signal_date ORDER BY date)
),
triggers AS (
    SELECT *, adj_close <= stop_level * peak AS stopped FROM paths
    WHERE step = max_bars OR step < max_bars AND stopped
    QUALIFY step = min(step) OVER (PARTITION BY strategy, ticker, signal_date)
)
SELECT strategy, ticker, signal_date, first_bar.date AS entry_date, t.date AS trigger_date,
       t.next_date AS exit_date,
       CASE stopped WHEN true THEN 'trailing_stop' WHEN false THEN 'holding_days' ELSE 'open'
       END AS reason,
       t.step::INT AS bars_held, t.gain AS trade_return
FROM entries
LEFT JOIN (FROM paths WHERE step = 1) first_bar USING (strategy, ticker, signal_date)
LEFT JOIN triggers t USING (strategy, ticker, signal_date)
