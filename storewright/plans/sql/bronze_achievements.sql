WITH ok AS (
    SELECT appid, name, run_at, ingest_seq,
           try_cast(json_extract(body, '$.achievementpercentages.achievements') AS JSON[]) AS items
    FROM responses
    WHERE endpoint = 'achievements' AND status = 200 AND coalesce(json_valid(body), false)
),
exploded AS (SELECT *, unnest(generate_series(1, len(items))) AS i FROM ok WHERE len(items) > 0)
SELECT appid, name, json_extract_string(items[i], '$.name') AS achievement_name,
       json_extract_string(items[i], '$.percent') AS percent, run_at AS fetched_at, ingest_seq, (i - 1)::INTEGER AS pos
FROM exploded
