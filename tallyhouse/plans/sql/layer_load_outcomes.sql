-- Each step of a layer load, and the batch, without their durations.
-- uses: checked_feeds
WITH steps AS (
    SELECT *,
        CASE WHEN step > (SELECT min(step) FROM checked_feeds WHERE NOT is_loadable) THEN 'skipped'
             WHEN is_loadable THEN 'loaded' ELSE 'failed' END AS status
    FROM checked_feeds
), outcomes AS (
    SELECT step, source_system, table_name, status,
        if(status = 'loaded', rows_offered, 0) AS rows_loaded,
        if(status = 'skipped', 0, rows_rejected) AS rows_rejected
    FROM steps
)
SELECT * FROM outcomes
UNION ALL
SELECT 7, 'ALL', 'ALL', if(bool_or(status = 'failed'), 'failed', 'loaded'),
    sum(rows_loaded)::bigint, sum(rows_rejected)::bigint
FROM outcomes
