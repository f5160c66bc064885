WITH spells AS (
    SELECT list_name, ticker, coalesce(valid_from, DATE '0001-01-01') AS since,
           coalesce(valid_to, DATE '9999-12-31') AS until
    FROM ticker_lists WHERE list_type = 'index_constituents'
),
members AS (
    SELECT list_name, ticker,
           bool_or((SELECT max(date) FROM prices) BETWEEN since AND until) AS still_member
    FROM spells GROUP BY list_name, ticker
)
SELECT DISTINCT list_name, ticker, date, close, still_member
FROM prices JOIN spells USING (ticker) JOIN members USING (list_name, ticker)
WHERE date BETWEEN since AND until
