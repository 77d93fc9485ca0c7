SELECT id, arg_max(payload, run_id) AS payload, arg_max(extracted_at, run_id) AS extracted_at
FROM user_feed
GROUP BY id
UNION ALL
SELECT * FROM crm_users ANTI JOIN user_feed USING (id)
