WITH ok AS (
    SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date, appid AS source_appid, name AS source_name,
           received_at AS extracted_timestamp, try_cast(json_extract_string(body, '$.success') AS INTEGER) AS success,
           CASE WHEN json_type(body, '$.query_summary') = 'OBJECT' THEN struct_pack(
               num_reviews := json_extract_string(body, '$.query_summary.num_reviews'),
               review_score := json_extract_string(body, '$.query_summary.review_score'),
               review_score_desc := json_extract_string(body, '$.query_summary.review_score_desc'),
               total_positive := json_extract_string(body, '$.query_summary.total_positive'),
               total_negative := json_extract_string(body, '$.query_summary.total_negative'),
               total_reviews := json_extract_string(body, '$.query_summary.total_reviews')) END AS query_summary,
           body, ingest_seq
    FROM responses
    WHERE endpoint = 'reviews' AND status = 200 AND coalesce(json_valid(body), false)
)
SELECT snapshot_date, source_appid, source_name, extracted_timestamp, success, query_summary, body
FROM ok WHERE success = 1
QUALIFY row_number() OVER (PARTITION BY snapshot_date, source_appid ORDER BY ingest_seq) = 1
