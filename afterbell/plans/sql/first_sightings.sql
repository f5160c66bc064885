-- Each address's first sighting, with the number of its sightings.
SELECT * REPLACE (impact_score::INT AS impact_score),
       count(DISTINCT news_id) OVER (PARTITION BY url) AS n_sightings
FROM news WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, news_id) = 1
