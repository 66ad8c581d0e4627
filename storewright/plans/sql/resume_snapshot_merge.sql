SELECT snapshot_date, source_appid, ingest_seq, extracted_timestamp
FROM app_details
QUALIFY row_number() OVER (PARTITION BY snapshot_date, source_appid ORDER BY ingest_seq) = 1
