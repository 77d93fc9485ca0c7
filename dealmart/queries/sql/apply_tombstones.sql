SELECT module, id,
       CASE WHEN id IS NULL OR module = 'DealHistory' THEN 'ignored'
            WHEN module NOT IN (SELECT module FROM known_modules) THEN 'ignored'
            WHEN is_deleted = 0 THEN 'flagged'
            WHEN is_deleted != 0 THEN 'already_deleted'
            ELSE 'unknown'
       END AS outcome,
       min(run_id) AS first_run_id, count(DISTINCT run_id) AS polls
FROM deleted_feed LEFT JOIN crm_records USING (module, id)
GROUP BY 1, 2, 3
