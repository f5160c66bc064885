SELECT (row_number() OVER (ORDER BY momentum_score DESC, ticker))::INT AS place,
       ticker, close, ret_20, ret_60, momentum_score, rsi14
FROM ${universe_snapshot} WHERE momentum_score IS NOT NULL QUALIFY place <= 10
