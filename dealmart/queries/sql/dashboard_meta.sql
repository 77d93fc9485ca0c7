SELECT 'row_count' AS section, view_name AS name, row_count AS number, NULL::TEXT AS label
FROM build_views
UNION ALL SELECT 'setting', 'currency', NULL, 'INR'
UNION ALL SELECT 'setting', 'amount_field', NULL, 'amount_inr'
UNION ALL SELECT 'setting', 'fiscal_year', NULL, 'April-March'
UNION ALL SELECT 'last_sync', module, records_seen, last_run_at FROM sync_state
UNION ALL SELECT 'snapshots', 'days', days, NULL FROM snapshot_report
UNION ALL SELECT 'snapshots', 'first_day', NULL, first_day FROM snapshot_report
UNION ALL SELECT 'snapshots', 'last_day', NULL, last_day FROM snapshot_report
UNION ALL SELECT 'caveat', 'usd_deals', count(*), NULL FROM typed_deals WHERE currency = 'USD'
UNION ALL SELECT 'caveat', 'undated_deals', count(*) - count(closing_date), NULL FROM typed_deals
UNION ALL SELECT 'caveat', 'undated_won_deals', count(*) - count(closing_date), NULL
FROM typed_deals WHERE is_won = 1
