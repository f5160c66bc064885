WITH market AS ${universe_snapshot}
SELECT 'high' AS side, (row_number() OVER (ORDER BY range_pos DESC, ticker))::INT AS place,
       ticker, close, range_pos
FROM market WHERE range_pos >= 0.98
UNION ALL
SELECT 'low', (row_number() OVER (ORDER BY range_pos, ticker))::INT, ticker, close, range_pos
FROM market WHERE range_pos <= 0.02
