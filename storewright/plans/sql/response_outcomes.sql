WITH labelled AS (
    SELECT endpoint,
        CASE
            WHEN status IS NULL THEN 'error'
            WHEN status = 200 AND NOT coalesce(json_valid(body), false) THEN 'error'
            WHEN status = 200 AND endpoint = 'details'
                 AND NOT coalesce(json_type(map_extract_value(try_cast(try_cast(body AS JSON) AS MAP(VARCHAR, JSON)), appid::VARCHAR), '$.success') = 'BOOLEAN'
                     AND json_extract_string(map_extract_value(try_cast(try_cast(body AS JSON) AS MAP(VARCHAR, JSON)), appid::VARCHAR), '$.success') = 'true', false)
                 THEN 'no_data'
            WHEN status = 200 AND endpoint = 'reviews'
                 AND NOT coalesce(try_cast(json_extract_string(body, '$.success') AS INTEGER) = 1, false) THEN 'no_data'
            WHEN status = 200 AND endpoint = 'player_counts'
                 AND NOT coalesce(try_cast(json_extract_string(body, '$.response.result') AS INTEGER) = 1, false) THEN 'no_data'
            WHEN status = 200 AND endpoint = 'owner_estimates'
                 AND NOT coalesce(len(json_keys(body)) > 0, false) THEN 'no_data'
            WHEN status = 200 THEN 'ok'
            WHEN status = 403 AND endpoint = 'achievements' THEN 'no_data'
            WHEN status = 429 AND endpoint = 'details' THEN 'rate_limited'
            ELSE 'failed'
        END AS outcome
    FROM responses
)
SELECT endpoint, outcome, count(*)::BIGINT AS replies FROM labelled GROUP BY ALL
