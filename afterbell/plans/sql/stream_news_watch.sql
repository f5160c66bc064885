SELECT time_bucket(INTERVAL 30 MINUTE, n.fetched_at AT TIME ZONE 'UTC') AS window_start,
       count(*) AS n_polled, count(s.url) AS n_new,
       count(*) FILTER (s.impact_score >= 7) AS n_escalated
FROM (SELECT DISTINCT news_id, fetched_at FROM news) n
LEFT JOIN ${first_sightings} s USING (news_id)
GROUP BY ALL
