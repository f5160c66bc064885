WITH named AS (
    SELECT DISTINCT news_id, category, impact_score, unnest(tickers) AS ticker,
           published_at AT TIME ZONE 'UTC' AS published
    FROM ${first_sightings}
    WHERE published_at IS NOT NULL AND category IS NOT NULL AND impact_score IS NOT NULL
),
bars AS (SELECT *, date + INTERVAL 330 MINUTE AS closes_at FROM ${daily_returns})
SELECT category, impact_score, count(*) AS n_pairs, avg(move) AS mean_return,
       avg(abs(move)) AS mean_abs_return
FROM (SELECT category, impact_score, arg_min_null(move, closes_at) AS move
      FROM named JOIN bars USING (ticker)
      WHERE closes_at > published AND closes_at <= published + INTERVAL 168 HOUR
      GROUP BY news_id, ticker, category, impact_score)
WHERE move IS NOT NULL GROUP BY ALL
