WITH pages AS (
    SELECT run_at, ingest_seq, status = 200 AND coalesce(json_valid(body), false) AS ok,
           CASE WHEN status = 200 AND json_valid(body) THEN try_cast(json_extract(body, '$.response.apps') AS JSON[]) END AS apps,
           CASE WHEN status = 200 AND json_valid(body)
                THEN json_type(body, '$.response.have_more_results') = 'BOOLEAN'
                     AND json_extract_string(body, '$.response.have_more_results') = 'true' END AS more
    FROM responses WHERE endpoint = 'catalog'
),
flags AS (
    SELECT *, CASE WHEN ok THEN coalesce(len(apps), 0) ELSE 0 END AS n,
           ok AND coalesce(len(apps), 0) = 0 AS stops_before,
           ok AND coalesce(len(apps), 0) > 0 AND NOT coalesce(more, false) AS stops_after
    FROM pages
),
bounded AS (
    SELECT *,
        min(CASE WHEN stops_before THEN ingest_seq END) OVER (PARTITION BY run_at) AS empty_at,
        min(CASE WHEN stops_after THEN ingest_seq END) OVER (PARTITION BY run_at) AS last_at,
        coalesce(sum(n) OVER (PARTITION BY run_at ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS page_offset,
        max(run_at) OVER (PARTITION BY CAST(run_at AT TIME ZONE 'UTC' AS DATE)) AS day_run
    FROM flags
),
used AS (
    SELECT * FROM bounded
    WHERE coalesce(ingest_seq < empty_at, true) AND coalesce(ingest_seq <= last_at, true) AND run_at = day_run
),
exploded AS (SELECT *, unnest(generate_series(1, len(apps))) AS i FROM used WHERE len(apps) > 0)
SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date, (page_offset + i - 1)::BIGINT AS pos,
       try_cast(json_extract_string(apps[i], '$.appid') AS BIGINT) AS appid, json_extract_string(apps[i], '$.name') AS name,
       run_at AS ingested_at
FROM exploded
