WITH RECURSIVE entries AS (
    SELECT *, 60 AS max_bars, 0.880000001::DOUBLE AS stop_level FROM ${next_open_fills}
    WHERE status = 'filled' AND ticker IN ${universe_tickers}
      AND signal_date NOT IN (SELECT date FROM ${regime_history} WHERE label = 'Bear')
),
followed AS MATERIALIZED (SELECT * EXCLUDE (costs, bars_held) FROM ${followed_trades}),
kept AS (
    FROM followed QUALIFY signal_date = min(signal_date) OVER (PARTITION BY strategy, ticker)
    UNION ALL
    SELECT f.* FROM kept k JOIN followed f
        ON f.strategy = k.strategy AND f.ticker = k.ticker AND f.signal_date >= k.exit_date
    QUALIFY f.signal_date = min(f.signal_date) OVER (PARTITION BY f.strategy, f.ticker)
)
FROM kept
