-- Distinct landed flow records with their parsed day, null if it is not a real yyyy-MM-dd.
SELECT DISTINCT *,
       coalesce(regexp_full_match(stock_id, '[0-9]{4}'), false) AS good_ticker,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS day
FROM vendor_flows
