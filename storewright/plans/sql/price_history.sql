WITH games AS (SELECT * FROM app_details WHERE type = 'game'),
chosen AS (
    SELECT source_appid AS appid, snapshot_date, price_overview.final::DOUBLE / 100 AS price_final,
           price_overview.currency AS currency
    FROM games
    QUALIFY row_number() OVER (
        PARTITION BY source_appid, snapshot_date
        ORDER BY (CASE WHEN regexp_full_match(extracted_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(extracted_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN extracted_timestamp ELSE extracted_timestamp || 'Z' END AS TIMESTAMPTZ) END) DESC NULLS LAST, ingest_seq DESC) = 1
),
ordered AS (
    SELECT *, lag(price_final) OVER w AS previous_price, lag(currency) OVER w AS previous_currency,
           row_number() OVER w AS n
    FROM chosen WINDOW w AS (PARTITION BY appid ORDER BY snapshot_date)
)
SELECT appid, snapshot_date, price_final, currency, previous_price FROM ordered
WHERE n = 1 OR price_final IS DISTINCT FROM previous_price OR currency IS DISTINCT FROM previous_currency
