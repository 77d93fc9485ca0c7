SELECT module, id, payload, modified_time, extracted_at,
       CASE WHEN EXISTS (
           SELECT 1 FROM usable_deletions d
           WHERE d.module = v.module AND d.id = v.id AND (v.run_id IS NULL OR d.run_id >= v.run_id)
       ) THEN 1 ELSE v.is_deleted END AS is_deleted
FROM record_versions v
QUALIFY row_number() OVER (
    PARTITION BY module, id ORDER BY run_id DESC NULLS LAST, page_no DESC, pos DESC
) = 1
