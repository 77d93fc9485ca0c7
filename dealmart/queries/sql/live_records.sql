SELECT * FROM crm_records LEFT JOIN payload_fields USING (payload) WHERE is_deleted = 0
