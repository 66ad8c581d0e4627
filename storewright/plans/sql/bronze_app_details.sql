WITH ok AS (
    SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date, appid AS source_appid,
           received_at AS extracted_timestamp, ingest_seq,
           map_extract_value(try_cast(try_cast(body AS JSON) AS MAP(VARCHAR, JSON)), appid::VARCHAR) AS entry
    FROM responses
    WHERE endpoint = 'details' AND status = 200 AND coalesce(json_valid(body), false)
)
SELECT snapshot_date, source_appid, extracted_timestamp, ingest_seq, json_extract(entry, '$.data')::VARCHAR AS data
FROM ok
WHERE json_type(entry, '$.success') = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, source_appid ORDER BY ingest_seq) = 1
