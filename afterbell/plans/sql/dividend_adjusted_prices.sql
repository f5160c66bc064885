SELECT p.ticker, date, close, coalesce(product(factor), 1) AS adj_factor,
       close * adj_factor AS adj_close
FROM prices p LEFT JOIN ${dividend_events} e ON e.ticker = p.ticker AND ex_date > date
GROUP BY p.ticker, date, close
