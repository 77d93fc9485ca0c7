SELECT source, module, id, is_deleted, length(payload)::INT AS payload_chars
FROM (
    SELECT 'records' AS source, module, id, is_deleted, payload FROM crm_records
    UNION ALL SELECT 'users', NULL, id, NULL, payload FROM crm_users
)
ANTI JOIN well_formed_payloads USING (payload)
