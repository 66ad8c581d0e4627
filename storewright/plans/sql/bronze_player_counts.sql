SELECT appid, name,
       try_cast(json_extract_string(body, '$.response.player_count') AS BIGINT) AS player_count,
       run_at AS fetched_at, ingest_seq
FROM responses
WHERE endpoint = 'player_counts' AND status = 200 AND json_valid(body)
  AND try_cast(json_extract_string(body, '$.response.result') AS INTEGER) = 1
