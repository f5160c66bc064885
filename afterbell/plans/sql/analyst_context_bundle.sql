WITH facts AS (
    SELECT portfolio_id, coalesce(sum(market_value), 0) AS market_value,
           coalesce(sum(unrealized_pnl), 0) AS unrealized_pnl,
           first(ticker ORDER BY abs(day_move) DESC, ticker)
               FILTER (day_move IS NOT NULL) AS top_mover,
           first(day_move ORDER BY abs(day_move) DESC NULLS LAST, ticker) AS top_move,
           count(*) FILTER (abs(foreign_streak) >= 3) AS n_streaks
    FROM ${holdings_valuation} GROUP BY portfolio_id
),
relevant AS (
    SELECT portfolio_id, count(DISTINCT news_id) AS n_stories,
           first(news_id ORDER BY impact_score DESC, news_id) AS top_news_id
    FROM (SELECT news_id, impact_score, unnest(tickers) AS ticker FROM ${first_sightings}
          WHERE impact_score >= 7
            AND (published_at AT TIME ZONE 'UTC' + INTERVAL 8 HOUR)::DATE = ${report_day})
    JOIN holdings USING (ticker) GROUP BY portfolio_id
)
SELECT portfolio_id, ${report_day} AS as_of, market_value, unrealized_pnl, top_mover, top_move,
       n_streaks, coalesce(n_stories, 0) AS n_stories, top_news_id
FROM facts LEFT JOIN relevant USING (portfolio_id)
