SELECT run_id, module, page_no, pos, id, modified_at,
       CASE WHEN instant IS NULL THEN 'full' ELSE 'delta' END AS mode
FROM record_versions
LEFT JOIN sync_state USING (module)
LEFT JOIN text_readings ON content = watermark
WHERE run_id IS NOT NULL AND (instant IS NULL OR modified_at IS NULL OR modified_at >= instant)
