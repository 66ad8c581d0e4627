WITH lists AS (
    SELECT run_at, ingest_seq, try_cast(try_cast(body AS JSON) AS MAP(VARCHAR, JSON)) AS m
    FROM responses
    WHERE endpoint = 'top_list' AND status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
),
numbered AS (
    SELECT run_at, (row_number() OVER (PARTITION BY run_at ORDER BY ingest_seq))::INTEGER AS list_no, map_entries(m) AS entries
    FROM lists WHERE m IS NOT NULL
),
exploded AS (SELECT run_at, list_no, entries, unnest(generate_series(1, len(entries))) AS i FROM numbered)
SELECT run_at, list_no, i::INTEGER AS rank, try_cast(entries[i].key AS BIGINT) AS appid,
       coalesce(json_extract_string(entries[i].value, '$.name'), '') AS name
FROM exploded
