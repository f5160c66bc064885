WITH months AS (
    SELECT rebalance_date, fill_date, lead(fill_date) OVER w AS end_date,
           lead(rebalance_date) OVER w AS next_rebalance
    FROM ${rebalance_dates} WHERE frequency = 'monthly' WINDOW w AS (ORDER BY rebalance_date)
),
index_bars AS ${index_members_by_day},
adjusted_closes AS ${dividend_adjusted_prices},
marks AS (
    SELECT t.ticker, fill_date AS day, if(open > 0, open, NULL) AS opening,
           coalesce(opening * a.adj_factor,
                    (SELECT arg_max(adj_close, date) FROM adjusted_closes b
                     WHERE b.ticker = t.ticker AND b.date < fill_date AND adj_close > 0)) AS price
    FROM (SELECT DISTINCT ticker FROM prices) t JOIN months ON fill_date IS NOT NULL
    LEFT JOIN prices p ON p.ticker = t.ticker AND p.date = fill_date
    LEFT JOIN adjusted_closes a ON a.ticker = t.ticker AND a.date = fill_date
),
outcomes AS (
    SELECT list_name, rebalance_date, next_rebalance, m.ticker, close, bought.opening,
           sold.price / bought.price - 1 AS gain
    FROM index_bars m JOIN months ON date = rebalance_date
    JOIN marks bought ON bought.ticker = m.ticker AND bought.day = fill_date
    JOIN marks sold ON sold.ticker = m.ticker AND sold.day = end_date
    WHERE close > 0
),
stakes AS (
    SELECT *, if(abs(opening / close - 1) < 0.095, 1000 * floor(1125 / opening) * opening, 0) AS stake
    FROM ${factor_strategy_picks} JOIN outcomes USING (list_name, rebalance_date, ticker)
),
deals AS (
    SELECT list_name, rebalance_date, sum(stake) AS amount
    FROM (SELECT list_name, rebalance_date, ticker, stake FROM stakes
          UNION ALL SELECT list_name, next_rebalance, ticker, -stake * (1 + gain) FROM stakes)
    GROUP BY list_name, rebalance_date, ticker
)
SELECT list_name, rebalance_date, fill_date, end_date, coalesce(held, 0)::INT AS n_held,
       coalesce(earned, 0) AS gross_pnl, coalesce(paid, 0) AS costs,
       1e7 + sum(gross_pnl - costs) OVER (PARTITION BY list_name ORDER BY rebalance_date) AS equity,
       benchmark_return
FROM (SELECT DISTINCT list_name FROM index_bars) JOIN months ON end_date IS NOT NULL
NATURAL LEFT JOIN (SELECT list_name, rebalance_date, count(*) FILTER (stake > 0) AS held,
                          sum(stake * gain) AS earned FROM stakes GROUP BY ALL)
NATURAL LEFT JOIN (SELECT list_name, rebalance_date,
                          sum(amount * if(amount > 0, 0.0012125, -0.0042125)) AS paid
                   FROM deals GROUP BY ALL)
NATURAL LEFT JOIN (SELECT list_name, rebalance_date, avg(gain) AS benchmark_return
                   FROM outcomes GROUP BY ALL)
