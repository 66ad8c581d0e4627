WITH parsed AS (
    SELECT appid, achievement_name, ingest_seq, percent AS raw_percent, fetched_at AS raw_fetched_at,
           (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(fetched_at, '(Z|[+-]\d{2}:\d{2})$') THEN fetched_at ELSE fetched_at || 'Z' END AS TIMESTAMPTZ) END) AS ts,
           (CASE WHEN regexp_full_match(percent, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS v
    FROM achievement_log
)
SELECT ingest_seq, appid, achievement_name, raw_percent AS percent, raw_fetched_at AS fetched_at,
       CASE WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN v IS NULL THEN 'bad_percent'
            ELSE 'bad_name' END AS reason
FROM parsed
WHERE ts IS NULL OR v IS NULL OR achievement_name IS NULL OR length(achievement_name) < 1
