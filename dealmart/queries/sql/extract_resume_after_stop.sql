WITH stop AS (
    SELECT coalesce(min(run_id) FILTER (finished_at IS NULL), max(run_id)) AS run FROM sync_runs
)
SELECT 'stopped' AS phase, k.module, count(r.id) AS records, count(*) FILTER (r.live) AS live,
       coalesce(
           (SELECT arg_max(started_at, run_id) FROM sync_runs s, stop
            WHERE s.module = k.module AND finished_at IS NOT NULL AND run_id <= stop.run),
           (SELECT watermark FROM sync_state s WHERE s.module = k.module)
       ) AS watermark
FROM known_modules k
LEFT JOIN (SELECT * FROM records_after_runs JOIN stop ON after_run = run) r USING (module)
GROUP BY k.module
UNION ALL
SELECT 'resumed', module, count(id), count(*) FILTER (is_deleted = 0), any_value(watermark)
FROM known_modules
LEFT JOIN extract_incremental USING (module)
LEFT JOIN update_sync_state USING (module)
GROUP BY module
