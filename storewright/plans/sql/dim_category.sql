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
occurrences AS (
    SELECT appid, e.id AS category_id, e.description AS category_name
    FROM (SELECT appid, unnest(categories) AS e FROM games)
    WHERE e IS NOT NULL
),
counts AS (
    SELECT category_id, category_name, count(*) AS n FROM occurrences WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT category_id, category_name FROM counts
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY (category_name IS NULL), n DESC, category_name) = 1
