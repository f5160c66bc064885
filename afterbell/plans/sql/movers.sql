-- Five gainers and five losers among the including statement's feature rows in market.
SELECT side, place::INT AS place, ticker, close, ret_1, volume_z FROM (
    SELECT 'gainer' AS side, row_number() OVER (ORDER BY ret_1 DESC NULLS LAST, ticker) AS place, *
    FROM market
    UNION ALL
    SELECT 'loser', row_number() OVER (ORDER BY ret_1 NULLS LAST, ticker), * FROM market
) WHERE place <= 5
