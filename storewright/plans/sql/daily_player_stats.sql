WITH parsed AS (
    SELECT appid, ingest_seq, player_count AS raw_count, fetched_at AS raw_fetched_at,
           (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(fetched_at, '(Z|[+-]\d{2}:\d{2})$') THEN fetched_at ELSE fetched_at || 'Z' END AS TIMESTAMPTZ) END) AS ts,
           (CASE WHEN regexp_full_match(player_count, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*') AND isfinite(try_cast(regexp_extract(player_count, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN try_cast(regexp_extract(player_count, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS v
    FROM player_log
),
valid AS (
    SELECT appid, ts, (CASE WHEN v > -9.2e18 AND v < 9.2e18 THEN trunc(v)::BIGINT END) AS player_count, ingest_seq
    FROM parsed WHERE ts IS NOT NULL AND v IS NOT NULL AND v >= 0
),
silver AS (
    SELECT appid, ts AS fetched_at, player_count FROM valid
    QUALIFY row_number() OVER (PARTITION BY appid, ts ORDER BY ingest_seq DESC) = 1
),
fact AS (SELECT appid, CAST(strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id, player_count FROM silver),
per_day AS (
    SELECT appid, date_id, count(*)::BIGINT AS observations, min(player_count) AS min_players,
           max(player_count) AS peak_players, avg(player_count) AS mean_players
    FROM fact GROUP BY appid, date_id
)
SELECT appid, date_id, observations, min_players, peak_players, mean_players,
       peak_players - lag(peak_players) OVER (PARTITION BY appid ORDER BY date_id) AS change
FROM per_day
