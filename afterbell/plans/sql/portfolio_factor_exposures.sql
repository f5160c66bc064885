WITH ticker_scores AS (
    SELECT ticker, unnest(['momentum', 'reversion', 'volatility']) AS factor,
           unnest([momentum_z, reversion_z, volatility_z]) AS score
    FROM ${factor_scores} WHERE date = ${report_day}
    UNION ALL
    SELECT ticker, unnest(['value', 'quality']), unnest([value_score, quality_score])
    FROM ${value_quality_factors}
    WHERE date = (SELECT max(rebalance_date) FROM ${rebalance_dates}
                  WHERE frequency = 'monthly' AND rebalance_date <= ${report_day})
),
lines AS (
    SELECT portfolio_id, ticker, nullif(market_value, 0) AS worth,
           unnest(['momentum', 'reversion', 'volatility', 'value', 'quality']) AS factor
    FROM ${holdings_valuation}
)
SELECT portfolio_id, ${report_day} AS as_of, factor, count(worth * score) AS n_scored,
       sum(worth * score) / sum(abs(worth)) FILTER (score IS NOT NULL) AS exposure,
       coalesce(sum(abs(worth)) FILTER (score IS NOT NULL), 0) / sum(abs(worth)) AS coverage
FROM lines LEFT JOIN ticker_scores USING (ticker, factor) GROUP BY portfolio_id, factor
