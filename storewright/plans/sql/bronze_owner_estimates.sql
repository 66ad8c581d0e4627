WITH ok AS (
    SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date, appid AS requested_appid,
           try_cast(json_extract_string(body, '$.appid') AS BIGINT) AS appid, received_at AS extracted_timestamp,
           body, ingest_seq
    FROM responses
    WHERE endpoint = 'owner_estimates' AND status = 200 AND coalesce(json_valid(body), false)
      AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
)
SELECT snapshot_date, requested_appid, appid, extracted_timestamp, body FROM ok
QUALIFY row_number() OVER (PARTITION BY snapshot_date, requested_appid ORDER BY ingest_seq) = 1
