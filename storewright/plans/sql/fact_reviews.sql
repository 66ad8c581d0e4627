WITH latest AS (SELECT * FROM review_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM review_snapshots)),
parsed AS (
    SELECT source_appid AS appid, snapshot_date, ingest_seq,
           (CASE WHEN regexp_full_match(extracted_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(extracted_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN extracted_timestamp ELSE extracted_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS fetched_at,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.total_reviews, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.total_reviews, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.total_reviews, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_reviews, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS total_reviews,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.total_positive, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.total_positive, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.total_positive, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_positive, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS total_positive,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.total_negative, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.total_negative, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.total_negative, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.total_negative, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS total_negative,
           (CASE WHEN (CASE WHEN regexp_full_match(query_summary.review_score, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) > -9.2e18 AND (CASE WHEN regexp_full_match(query_summary.review_score, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) < 9.2e18 THEN trunc((CASE WHEN regexp_full_match(query_summary.review_score, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(query_summary.review_score, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END))::BIGINT END) AS review_score,
           query_summary.review_score_desc AS review_score_desc
    FROM latest
),
cleaned AS (
    SELECT *, CASE WHEN total_reviews > 0 THEN total_positive::DOUBLE / total_reviews END AS positive_ratio,
           coalesce(total_reviews > 0, false) AS has_reviews
    FROM parsed
),
silver AS (
    SELECT * FROM cleaned WHERE fetched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, fetched_at ORDER BY ingest_seq DESC) = 1
)
SELECT appid, CAST(strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id, fetched_at, total_reviews, total_positive, total_negative, review_score, positive_ratio, has_reviews FROM silver
