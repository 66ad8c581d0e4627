WITH parsed AS (
    SELECT appid, achievement_name, ingest_seq, percent AS raw_percent, fetched_at AS raw_fetched_at,
           (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(fetched_at, '(Z|[+-]\d{2}:\d{2})$') THEN fetched_at ELSE fetched_at || 'Z' END AS TIMESTAMPTZ) END) AS ts,
           (CASE WHEN regexp_full_match(percent, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS v
    FROM achievement_log
),
flagged AS (
    SELECT *, coalesce(ts IS NOT NULL AND v IS NOT NULL AND achievement_name IS NOT NULL
                       AND length(achievement_name) >= 1, false) AS ok
    FROM parsed
),
written AS (SELECT appid, achievement_name, ts FROM flagged WHERE ok GROUP BY appid, achievement_name, ts)
SELECT
    (SELECT count(*) FROM flagged)::BIGINT AS rows_loaded,
    (SELECT count(*) FROM flagged WHERE NOT ok)::BIGINT AS rows_invalid,
    ((SELECT count(*) FROM flagged WHERE ok) - (SELECT count(*) FROM written))::BIGINT AS rows_duplicate,
    (SELECT count(*) FROM written)::BIGINT AS rows_written,
    (SELECT count(DISTINCT appid) FROM written)::BIGINT AS games,
    (SELECT count(DISTINCT ts) FROM written)::BIGINT AS timestamps,
    (SELECT coalesce(max(v) <= 1, false) FROM flagged WHERE ok) AS rescaled
