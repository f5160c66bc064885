WITH latest AS (
    SELECT investor, ticker, net AS net_shares, net / 1000 AS net_lots,
           net / nullif(f.volume, 0) AS volume_share,
           CASE investor WHEN 'foreign' THEN foreign_streak ELSE trust_streak END AS streak
    FROM ${bar_flows} f JOIN ${universe_snapshot} s USING (ticker)
    WHERE investor <> 'dealer' AND net IS NOT NULL AND s.date - f.date BETWEEN 0 AND 420
    QUALIFY f.date = max(f.date) OVER (PARTITION BY investor, ticker)
)
SELECT investor, side, place::INT AS place, ticker, net_shares, net_lots, volume_share, streak
FROM (
    SELECT *, 'buy' AS side,
           row_number() OVER (PARTITION BY investor ORDER BY net_shares DESC, ticker) AS place
    FROM latest
    UNION ALL
    SELECT *, 'sell', row_number() OVER (PARTITION BY investor ORDER BY net_shares, ticker)
    FROM latest
) WHERE place <= 5
