SELECT id,
       texts['Campaign_Name'] AS campaign_name,
       texts['Type'] AS campaign_type,
       texts['Status'] AS status,
       numbers['Expected_Revenue'] AS expected_revenue,
       numbers['Budgeted_Cost'] AS budgeted_cost,
       numbers['Actual_Cost'] AS actual_cost,
       dates['Start_Date'] AS start_date,
       dates['End_Date'] AS end_date,
       labels['Owner'] AS owner_name,
       modified_time
FROM live_records
WHERE module = 'Campaigns'
