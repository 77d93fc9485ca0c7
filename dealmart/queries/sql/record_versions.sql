-- Stored rows, which have no run, and pulled ones, each with the instant of its stamp.
SELECT versions.*, instant AS modified_at
FROM (
    SELECT * FROM crm_records UNION ALL BY NAME SELECT *, 0 AS is_deleted FROM usable_changes
) AS versions
LEFT JOIN text_readings ON content = modified_time
