-- Window means of equal series differ here in their last digits, which must not break a tie.
SELECT (row_number() OVER (ORDER BY round(mean_reversion_score, 12) DESC, ticker))::INT AS place,
       ticker, close, rsi14, dist_sma20, mean_reversion_score
FROM ${universe_snapshot}
WHERE rsi14 < 35 AND close <> 0 AND sma20 <> 0 AND close - sma20 <= 1e-9
QUALIFY place <= 10
