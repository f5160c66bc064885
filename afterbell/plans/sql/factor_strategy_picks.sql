WITH adjusted AS ${adjusted_bars},
daily AS (WITH prices AS (FROM adjusted) FROM ${factor_scores}),
candidates AS (
    SELECT list_name, date AS rebalance_date, ticker,
           momentum_z + coalesce(reversion_z, 0) - coalesce(volatility_z, 0)
               + coalesce(value_score, 0) + coalesce(quality_score, 0) AS score
    FROM ${index_members_by_day} JOIN daily USING (ticker, date)
    LEFT JOIN ${value_quality_factors} USING (ticker, date)
    WHERE close > 0 AND momentum_z IS NOT NULL
      AND date IN (SELECT rebalance_date FROM ${rebalance_dates} WHERE frequency = 'monthly')
      AND date NOT IN (SELECT date FROM ${regime_history} WHERE label = 'Bear')
)
SELECT list_name, rebalance_date, ticker,
       (row_number() OVER (PARTITION BY list_name, rebalance_date
                           ORDER BY round(score, 6) DESC, ticker))::INT AS place, score
FROM candidates QUALIFY place <= 8
