WITH next_bars AS (
    SELECT ticker, date, lead(date) OVER w AS fill_date, lead(open) OVER w AS fill_price
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT strategy, ticker, date AS signal_date, fill_date, fill_price,
       CASE WHEN fill_date IS NULL THEN 'pending'
            WHEN (fill_price > 0 AND close > 0) IS NOT TRUE THEN 'no_price'
            WHEN abs(fill_price / close - 1) >= 0.095 THEN 'limit'
            WHEN floor(1125 / fill_price) = 0 THEN 'too_small' ELSE 'filled' END AS status,
       CASE WHEN status = 'filled' THEN 1000 * floor(1125 / fill_price)::BIGINT ELSE 0 END AS qty
FROM ${strategy_entry_signals} JOIN next_bars USING (ticker, date)
