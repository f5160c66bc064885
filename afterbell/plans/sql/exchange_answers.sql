-- Distinct payloads with the members of their body, if that is a JSON object.
WITH parsed AS (
    SELECT DISTINCT payload_id, ticker, month_start,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS answer
    FROM exchange_months
)
SELECT payload_id, ticker, month_start, answer IS NOT NULL AS is_json,
       json_extract_string(answer, '$.stat') AS stat,
       coalesce(json_array_length(answer, '$.fields'), 0) AS n_fields,
       coalesce(from_json(json_extract(answer, '$.data'), '[["VARCHAR"]]'), []) AS data
FROM parsed
