SELECT '2026-04-13' AS snapshot_date, id AS deal_id, p.* EXCLUDE (payload)
FROM extract_incremental JOIN open_positions p USING (payload)
WHERE module = 'Deals' AND is_deleted = 0
