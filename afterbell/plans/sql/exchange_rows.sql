-- Every row of every answer, with its values where they can be read.
WITH listed AS (
    SELECT payload_id, ticker, unnest(data) AS cells, generate_subscripts(data, 1) AS position
    FROM ${exchange_answers}
),
trimmed AS (
    SELECT *,
           list_transform(cells, lambda c: regexp_replace(c, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS t
    FROM listed
),
cleaned AS (
    SELECT *, coalesce(replace(t[7], ',', ''), '') AS close_text,
           coalesce(replace(t[2], ',', ''), '') AS volume_text, string_split(t[1], '/') AS ymd,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' AS plain
    FROM trimmed
)
SELECT payload_id, ticker, position, coalesce(len(cells), 0) AS width,
       close_text NOT IN ('', '-', '--') AS has_close,
       CASE WHEN regexp_full_match(t[1], '[0-9]+/[0-9]+/[0-9]+')
            THEN try(make_date(ymd[1]::INT + 1911, ymd[2]::INT, ymd[3]::INT)) END AS date,
       CASE WHEN regexp_full_match(close_text, plain) THEN close_text::DOUBLE END AS close,
       CASE WHEN volume_text IN ('', '-', '--') THEN 0
            WHEN regexp_full_match(volume_text, plain)
            THEN try_cast(trunc(volume_text::DOUBLE) AS BIGINT) END AS volume
FROM cleaned
