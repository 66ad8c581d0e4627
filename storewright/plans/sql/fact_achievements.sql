WITH parsed AS (
    SELECT appid, achievement_name, ingest_seq, percent AS raw_percent, fetched_at AS raw_fetched_at,
           (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(fetched_at, '(Z|[+-]\d{2}:\d{2})$') THEN fetched_at ELSE fetched_at || 'Z' END AS TIMESTAMPTZ) END) AS ts,
           (CASE WHEN regexp_full_match(percent, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS v
    FROM achievement_log
),
valid AS (
    SELECT * FROM parsed
    WHERE ts IS NOT NULL AND v IS NOT NULL AND achievement_name IS NOT NULL AND length(achievement_name) >= 1
),
scale AS (SELECT coalesce(max(v) <= 1, false) AS rescale FROM valid),
scaled AS (
    SELECT appid, achievement_name, ts, ingest_seq,
           CASE WHEN (SELECT rescale FROM scale) THEN v * 100 ELSE v END AS p
    FROM valid
),
silver AS (
    SELECT appid, achievement_name,
           CASE WHEN p < 0 THEN 0.0 WHEN p > 100 THEN 100.0 ELSE p END AS percent,
           ts AS fetched_at
    FROM scaled
    QUALIFY row_number() OVER (PARTITION BY appid, achievement_name, ts ORDER BY ingest_seq DESC) = 1
)
SELECT appid, achievement_name, CAST(strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id, fetched_at, percent FROM silver
