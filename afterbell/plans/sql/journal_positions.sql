-- A trade enters the fold in the shape of the state: its signed shares, price and date.
WITH journals AS (
    SELECT run_id, ticker,
           list({qty: shares, cost: price, realized: 0::DOUBLE, oversold: 0::BIGINT,
                 day: trade_date}
                ORDER BY trade_date, trade_id) AS entries
    FROM ${booked_trades} GROUP BY ALL
),
replayed AS (
    SELECT run_id, ticker, list_reduce(
        entries,
        lambda s, t: CASE WHEN t.qty > 0 THEN {
            qty: s.qty + t.qty, cost: (s.qty * s.cost + t.qty * t.cost) / (s.qty + t.qty),
            realized: s.realized, oversold: s.oversold,
            day: CASE WHEN s.qty = 0 THEN t.day ELSE s.day END
        } ELSE {
            qty: greatest(s.qty + t.qty, 0), cost: s.cost,
            realized: s.realized + least(s.qty, -t.qty) * (t.cost - s.cost),
            oversold: s.oversold + greatest(-t.qty - s.qty, 0), day: s.day
        } END,
        {qty: 0::BIGINT, cost: 0::DOUBLE, realized: 0::DOUBLE, oversold: 0::BIGINT, day: NULL::DATE}
    ) AS book
    FROM journals
)
SELECT run_id, ticker, book.qty AS qty, CASE WHEN book.qty > 0 THEN book.cost END AS avg_cost,
       book.realized AS realized_pnl, book.oversold AS oversold_shares,
       CASE WHEN book.qty > 0 THEN book.day END AS opened_at
FROM replayed
