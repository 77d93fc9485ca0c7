SELECT module, field, kind, content, number, instant
FROM crm_records
JOIN payload_members USING (payload)
LEFT JOIN text_readings USING (content)
WHERE is_deleted = 0
