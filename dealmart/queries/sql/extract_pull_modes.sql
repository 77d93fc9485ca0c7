SELECT run_id, module,
       CASE WHEN instant IS NULL THEN 'full' ELSE 'delta' END AS mode,
       CASE WHEN instant IS NOT NULL THEN in_force END AS modified_since,
       (SELECT count(*) FROM usable_changes c WHERE c.run_id = p.run_id AND c.module = p.module)
           AS fetched,
       CASE WHEN finished_at IS NULL THEN in_force ELSE started_at END AS watermark_after
FROM (
    SELECT s.*,
           coalesce(
               (SELECT arg_max(e.started_at, e.run_id) FROM sync_runs e
                WHERE e.module = s.module AND e.run_id < s.run_id AND e.finished_at IS NOT NULL),
               watermark
           ) AS in_force
    FROM sync_runs s
    JOIN known_modules USING (module)
    LEFT JOIN sync_state USING (module)
) p
LEFT JOIN text_readings ON content = in_force
