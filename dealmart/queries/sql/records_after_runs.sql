-- By brute force, the whole store after each run: before and after that run's deletions.
SELECT after_run, module, id, payload,
       is_deleted = 0 AND coalesce(first_deletion >= after_run, true) AS live_before_poll,
       is_deleted = 0 AND coalesce(first_deletion > after_run, true) AS live
FROM (
    SELECT *, (
        SELECT min(d.run_id) FROM usable_deletions d
        WHERE d.module = v.module AND d.id = v.id AND (v.run_id IS NULL OR d.run_id >= v.run_id)
    ) AS first_deletion
    FROM record_versions v
)
JOIN (SELECT DISTINCT run_id AS after_run FROM sync_runs) ON run_id IS NULL OR run_id <= after_run
QUALIFY row_number() OVER (
    PARTITION BY after_run, module, id ORDER BY run_id DESC NULLS LAST, page_no DESC, pos DESC
) = 1
