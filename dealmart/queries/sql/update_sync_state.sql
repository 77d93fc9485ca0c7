SELECT module, last_run_at, watermark, records_seen
FROM (
    SELECT * FROM sync_state
    UNION ALL BY NAME
    SELECT module, run_id, finished_at AS last_run_at, started_at AS watermark,
           (SELECT count(*) FROM usable_changes c WHERE c.run_id = s.run_id AND c.module = s.module)
               AS records_seen
    FROM sync_runs s JOIN known_modules USING (module)
    WHERE finished_at IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY module ORDER BY run_id DESC NULLS LAST) = 1
