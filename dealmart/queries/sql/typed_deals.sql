SELECT id,
       texts['Deal_Name'] AS deal_name,
       coalesce(clean, texts['Stage']) AS stage,
       texts['Stage'] AS stage_raw,
       coalesce(place, 999) AS stage_order,
       (stage_raw = 'Closed Won')::INT AS is_won,
       (stage_raw = 'Closed Lost')::INT AS is_lost,
       1 - is_won - is_lost AS is_open,
       texts['Pipeline'] AS pipeline,
       labels['Owner'] AS owner_name,
       ids['Owner'] AS owner_id,
       labels['Account_Name'] AS account_name,
       ids['Account_Name'] AS account_id,
       labels['Contact_Name'] AS contact_name,
       texts['Currency'] AS currency,
       numbers['Amount'] AS amount_original,
       numbers['Exchange_Rate'] AS exchange_rate,
       amount_original / nullif(exchange_rate, 0) AS amount_inr,
       numbers['Probability'] AS probability,
       dates['Closing_Date'] AS closing_date,
       strftime(closing_date, '%Y-%m') AS closing_month,
       fiscal_years['Closing_Date'] AS fiscal_year,
       texts['Financial_Year'] AS fiscal_year_field,
       texts['Lead_Source'] AS lead_source,
       texts['Opportunity_Type'] AS opportunity_type,
       texts['Trial_Status'] AS trial_status,
       dates['Trial_End_Date'] AS trial_end_date,
       dates['Subscription_Start_Date'] AS subscription_start_date,
       dates['Subscription_End_Date'] AS subscription_end_date,
       dates['Proposal_Sent_Date'] AS proposal_sent_date,
       dates['Expected_Closure_Date'] AS expected_closure_date,
       numbers['Sales_Cycle_Duration'] AS sales_cycle_days,
       numbers['Overall_Sales_Duration'] AS overall_sales_days,
       texts['Hold_Reason'] AS hold_reason,
       texts['Lost_Reason'] AS lost_reason_misused,
       texts['Next_Step'] AS next_step,
       times['Last_Activity_Time'] AS last_activity_time,
       modified_time,
       extracted_at
FROM live_records LEFT JOIN funnel_stages ON raw = texts['Stage']
WHERE module = 'Deals'
