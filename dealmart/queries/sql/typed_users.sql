SELECT id, texts['full_name'] AS full_name, texts['email'] AS email, labels['role'] AS role,
       labels['profile'] AS profile, texts['status'] AS status
FROM crm_users LEFT JOIN payload_fields USING (payload)
