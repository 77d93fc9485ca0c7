-- Each usable row of the change feed once, with its modification stamp.
SELECT DISTINCT module, id, payload, run_id, page_no, pos, extracted_at,
       CASE WHEN texts['Modified_Time'] != '' THEN texts['Modified_Time']
            ELSE texts['Change_Log_Time__s']
       END AS modified_time
FROM change_feed
JOIN known_modules USING (module)
LEFT JOIN payload_fields USING (payload)
WHERE id IS NOT NULL
