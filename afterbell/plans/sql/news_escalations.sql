WITH alerts AS (SELECT * FROM ${first_sightings} WHERE impact_score >= 7),
named AS (SELECT DISTINCT news_id, unnest(tickers) AS ticker FROM alerts)
SELECT news_id, url, headline, category, impact_score,
       (SELECT coalesce(string_agg(ticker, ',' ORDER BY ticker), '') FROM named n
        WHERE n.news_id = a.news_id AND ticker IN ${tracked_tickers}) AS tracked_tickers,
       (SELECT count(DISTINCT portfolio_id) FROM named n JOIN holdings USING (ticker)
        WHERE n.news_id = a.news_id) AS n_portfolios
FROM alerts a
