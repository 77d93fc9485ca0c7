SELECT s.run_id, s.module, s.finished_at IS NOT NULL AS finished,
       (SELECT count(*) FROM usable_changes c WHERE c.run_id = s.run_id AND c.module = s.module)
           AS fetched,
       count(d.id) AS matched,
       count(d.id) FILTER (r.live_before_poll) AS newly_deleted,
       count(*) FILTER (r.live) AS live
FROM sync_runs s
JOIN known_modules USING (module)
LEFT JOIN records_after_runs r ON r.after_run = s.run_id AND r.module = s.module
LEFT JOIN usable_deletions d ON d.run_id = s.run_id AND d.module = r.module AND d.id = r.id
GROUP BY s.run_id, s.module, s.finished_at
