SELECT id,
       ids['Potential_Name'] AS deal_id,
       labels['Potential_Name'] AS deal_name,
       texts['Stage'] AS stage_raw,
       numbers['Stage_Duration_Calendar_Days'] AS stage_duration_days,
       numbers['Amount'] AS amount_original,
       numbers['Exchange_Rate'] AS exchange_rate,
       amount_original / nullif(exchange_rate, 0) AS amount_inr,
       numbers['Probability'] AS probability,
       dates['Closing_Date'] AS closing_date,
       texts['Moved_To__s'] AS moved_to,
       labels['Modified_By'] AS changed_by,
       times['Modified_Time'] AS changed_at,
       fiscal_years['Modified_Time'] AS fiscal_year
FROM live_records
WHERE module = 'DealHistory'
