WITH ok AS (
    SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M') AS period, received_at AS extracted_timestamp,
           body, ingest_seq
    FROM responses
    WHERE endpoint = 'featured' AND status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
)
SELECT period, extracted_timestamp, body FROM ok
QUALIFY row_number() OVER (PARTITION BY period ORDER BY ingest_seq DESC) = 1
