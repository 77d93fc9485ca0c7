SELECT module, count(id) AS records, count(*) FILTER (is_live) AS live,
       any_value(CASE WHEN earned IS NULL OR instant > earned THEN watermark
                      ELSE strftime(earned, '%Y-%m-%dT%H:%M:%SZ') END) AS watermark
FROM known_modules
LEFT JOIN (
    SELECT module, id, bool_or(is_deleted = 0) AS is_live
    FROM (
        SELECT module, id, is_deleted FROM crm_records
        UNION ALL SELECT module, id, 0 FROM landed_records
    )
    GROUP BY module, id
) USING (module)
LEFT JOIN (
    SELECT module,
           max(CASE WHEN sent <= received THEN sent ELSE received - INTERVAL 5 MINUTE END) AS earned
    FROM (
        SELECT module, sending.instant AS sent, receipt.instant AS received
        FROM api_pages
        JOIN walk_page_chains USING (pull_id)
        LEFT JOIN api_requests USING (response_id)
        LEFT JOIN text_readings sending ON sending.content = sent_at
        LEFT JOIN text_readings receipt ON receipt.content = received_at
        WHERE outcome = 'complete'
        QUALIFY response_id = min(response_id) OVER (PARTITION BY pull_id)
    )
    GROUP BY module
) USING (module)
LEFT JOIN sync_state USING (module)
LEFT JOIN text_readings ON content = watermark
GROUP BY module
