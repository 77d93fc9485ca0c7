SELECT dataset, row_count, CASE WHEN row_count > 0 THEN members END AS field_count
FROM (
    SELECT 'meta' AS dataset, 1::BIGINT AS row_count, 5 AS members
    UNION ALL SELECT 'bookings_fiscal', count(*), 4 FROM bookings_fiscal
    UNION ALL SELECT 'bookings_monthly', count(*), 4 FROM bookings_monthly_total
    UNION ALL SELECT 'open_pipeline', count(*), 6 FROM open_funnel
    UNION ALL SELECT 'v_open_pipeline', count(*), 6 FROM open_funnel
    UNION ALL SELECT 'pipelines', count(*), 6 FROM business_line_totals
    UNION ALL SELECT 'seasonality', count(*), 3 FROM seasonality
    UNION ALL SELECT 'reps', count(*), 4 FROM rep_bookings_by_year
    UNION ALL SELECT 'pipeline_history', count(*), 3 FROM open_value_history
    UNION ALL SELECT 'v_deals', count(*), 39 FROM typed_deals
    UNION ALL SELECT 'v_deal_history', count(*), 14 FROM typed_deal_history
    UNION ALL SELECT 'v_users', count(*), 6 FROM typed_users
)
