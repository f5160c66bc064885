WITH entries AS (
    SELECT 'crossing' AS strategy, ticker, date AS signal_date, 60 AS max_bars,
           0.88::DOUBLE AS stop_level
    FROM ${sma_cross_signals} WHERE direction = 'above'
)
SELECT * EXCLUDE (strategy) FROM ${exits}
