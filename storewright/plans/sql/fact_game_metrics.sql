WITH latest_details AS (
    SELECT * FROM app_details
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_details) AND type = 'game'
),
chosen AS (
    SELECT * FROM latest_details
    QUALIFY row_number() OVER (
        PARTITION BY source_appid
        ORDER BY (CASE WHEN regexp_full_match(extracted_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(extracted_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN extracted_timestamp ELSE extracted_timestamp || 'Z' END AS TIMESTAMPTZ) END) DESC NULLS LAST, ingest_seq DESC) = 1
),
games AS (
    SELECT source_appid AS appid, name, is_free, type,
           coalesce(release_date.coming_soon, false) AS coming_soon,
           CASE WHEN regexp_full_match(release_date.date, '\d{1,2} [A-Za-z]{3}, \d{4}')
                THEN CAST(try_strptime(release_date.date, '%d %b, %Y') AS DATE) END AS release_date,
           price_overview.final::DOUBLE / 100 AS price_final,
           price_overview.currency AS currency,
           (CASE WHEN regexp_full_match(required_age, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(required_age, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(required_age, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS required_age,
           regexp_replace(regexp_replace(short_description, '<[^>]+>', '', 'g'), '^[\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS short_description,
           platforms.windows AS on_windows, platforms.mac AS on_mac, platforms.linux AS on_linux,
           genres, developers, publishers, categories
    FROM chosen
),
p_parsed AS (
    SELECT appid, ingest_seq, (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(fetched_at, '(Z|[+-]\d{2}:\d{2})$') THEN fetched_at ELSE fetched_at || 'Z' END AS TIMESTAMPTZ) END) AS ts, (CASE WHEN regexp_full_match(player_count, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(player_count, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(player_count, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS v
    FROM player_log
),
fpc AS (
    SELECT appid, CAST(strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id, ts AS fetched_at, (CASE WHEN v > -9.2e18 AND v < 9.2e18 THEN trunc(v)::BIGINT END) AS player_count
    FROM p_parsed WHERE ts IS NOT NULL AND v IS NOT NULL AND v >= 0
    QUALIFY row_number() OVER (PARTITION BY appid, ts ORDER BY ingest_seq DESC) = 1
),
r_latest AS (SELECT * FROM review_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM review_snapshots)),
r_parsed AS (
    SELECT source_appid AS appid, snapshot_date, ingest_seq,
           (CASE WHEN regexp_full_match(extracted_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(extracted_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN extracted_timestamp ELSE extracted_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS fetched_at,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.total_reviews, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.total_reviews, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.total_reviews, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS total_reviews,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.total_positive, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.total_positive, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.total_positive, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS total_positive,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.total_negative, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.total_negative, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.total_negative, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS total_negative,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.review_score, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.review_score, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.review_score, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS review_score,
           query_summary.review_score_desc AS review_score_desc
    FROM r_latest
),
r_cleaned AS (
    SELECT *, CASE WHEN total_reviews > 0 THEN total_positive::DOUBLE / total_reviews END AS positive_ratio,
           coalesce(total_reviews > 0, false) AS has_reviews
    FROM r_parsed
),
fr AS (
    SELECT appid, CAST(strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id, fetched_at, total_reviews, total_positive, total_negative,
           review_score, positive_ratio, has_reviews
    FROM r_cleaned WHERE fetched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, fetched_at ORDER BY ingest_seq DESC) = 1
),
a_valid AS (
    SELECT appid, achievement_name, ingest_seq, (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(fetched_at, '(Z|[+-]\d{2}:\d{2})$') THEN fetched_at ELSE fetched_at || 'Z' END AS TIMESTAMPTZ) END) AS ts, (CASE WHEN regexp_full_match(percent, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(percent, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS v
    FROM achievement_log
    WHERE achievement_name IS NOT NULL AND length(achievement_name) >= 1
),
a_kept AS (SELECT * FROM a_valid WHERE ts IS NOT NULL AND v IS NOT NULL),
fa AS (
    SELECT appid, achievement_name, CAST(strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id, ts AS fetched_at,
           least(greatest(CASE WHEN (SELECT coalesce(max(v) <= 1, false) FROM a_kept) THEN v * 100 ELSE v END, 0.0), 100.0) AS percent
    FROM a_kept
    QUALIFY row_number() OVER (PARTITION BY appid, achievement_name, ts ORDER BY ingest_seq DESC) = 1
),
dg AS (SELECT appid, name, is_free, price_final, currency, release_date, coming_soon, required_age, on_windows, on_mac, on_linux, short_description FROM games),
players AS (
    SELECT appid, arg_max_null(player_count, fetched_at) AS latest_players, max(player_count) AS peak_players,
           avg(player_count) AS mean_players
    FROM fpc GROUP BY appid
),
rev AS (
    SELECT appid, arg_max_null(total_reviews, fetched_at) AS latest_total_reviews,
           arg_max_null(total_positive, fetched_at) AS latest_total_positive,
           arg_max_null(positive_ratio, fetched_at) AS latest_positive_ratio
    FROM fr GROUP BY appid
),
ach AS (
    SELECT appid, count(*)::BIGINT AS achievement_count, avg(percent) AS mean_completion
    FROM fa
    WHERE (appid, fetched_at) IN (SELECT (appid, max(fetched_at)) FROM fa GROUP BY appid)
    GROUP BY appid
),
metrics AS (
    SELECT dg.appid, dg.name, p.latest_players, p.peak_players, p.mean_players,
           r.latest_total_reviews, r.latest_total_positive, r.latest_positive_ratio,
           a.achievement_count, a.mean_completion
    FROM dg LEFT JOIN players p ON p.appid = dg.appid LEFT JOIN rev r ON r.appid = dg.appid
    LEFT JOIN ach a ON a.appid = dg.appid
)
SELECT * FROM metrics
