SELECT 'v_deals' AS view_name, count(*) AS row_count, 39 AS column_count FROM typed_deals
UNION ALL SELECT 'v_deal_history', count(*), 14 FROM typed_deal_history
UNION ALL SELECT 'v_leads', count(*), 20 FROM typed_leads
UNION ALL SELECT 'v_accounts', count(*), 12 FROM typed_accounts
UNION ALL SELECT 'v_contacts', count(*), 12 FROM typed_contacts
UNION ALL SELECT 'v_activities', count(*), 11 FROM typed_activities
UNION ALL SELECT 'v_campaigns', count(*), 11 FROM typed_campaigns
UNION ALL SELECT 'v_marketing_expense', count(*), 5 FROM typed_marketing_expense
UNION ALL SELECT 'v_users', count(*), 6 FROM typed_users
UNION ALL SELECT 'v_pipeline_snapshot', count(*), 8 FROM typed_snapshots
UNION ALL SELECT 'v_bookings_monthly', count(*), 5 FROM bookings_monthly
UNION ALL SELECT 'v_bookings_fiscal', count(*), 4 FROM bookings_fiscal
UNION ALL SELECT 'v_open_pipeline', count(*), 6 FROM open_funnel
