WITH dates AS (
    SELECT DISTINCT snapshot_date FROM app_catalog ORDER BY snapshot_date DESC LIMIT 2
),
bounds AS (SELECT max(snapshot_date) AS newer, min(snapshot_date) AS older, count(*) AS n FROM dates),
old_rows AS (SELECT DISTINCT appid, name FROM app_catalog, bounds WHERE n = 2 AND snapshot_date = older),
new_rows AS (SELECT DISTINCT appid, name FROM app_catalog, bounds WHERE n = 2 AND snapshot_date = newer)
SELECT coalesce(n.appid, o.appid) AS appid,
       CASE WHEN o.appid IS NULL THEN 'added' WHEN n.appid IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       o.name AS old_name, n.name AS new_name
FROM old_rows o FULL OUTER JOIN new_rows n ON o.appid = n.appid
WHERE o.appid IS NULL OR n.appid IS NULL OR o.name IS DISTINCT FROM n.name
