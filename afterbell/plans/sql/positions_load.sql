SELECT portfolio_id, ticker, qty, avg_cost, NULL::DATE AS opened_at, NULL::DATE AS closed_at
FROM holdings
QUALIFY bool_and(regexp_full_match(ticker, '[0-9]{4}') AND qty IS NOT NULL AND avg_cost IS NOT NULL)
        OVER (PARTITION BY portfolio_id)
