SELECT url, sha256(url) AS story_id, news_id, published_at AT TIME ZONE 'UTC' AS published_at,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at, source, headline, category, impact_score,
       n_sightings
FROM ${first_sightings}
