SELECT feed, module,
       CASE WHEN module NOT IN (SELECT module FROM known_modules) THEN 'unknown_module'
            WHEN feed = 'deleted_feed' AND module = 'DealHistory' THEN 'no_recycle_bin'
            WHEN id IS NULL THEN 'no_id'
       END AS reason,
       count(*) AS feed_rows, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM (
    SELECT 'change_feed' AS feed, module, id, run_id FROM change_feed
    UNION ALL SELECT 'deleted_feed', module, id, run_id FROM deleted_feed
)
GROUP BY 1, 2, 3
HAVING reason IS NOT NULL
