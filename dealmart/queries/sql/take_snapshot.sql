SELECT * FROM deal_snapshots WHERE snapshot_date != '2026-04-06'
UNION ALL
SELECT '2026-04-06', id, p.* EXCLUDE (payload)
FROM crm_records JOIN open_positions p USING (payload)
WHERE module = 'Deals' AND is_deleted = 0
