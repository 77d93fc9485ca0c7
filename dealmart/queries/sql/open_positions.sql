-- For each payload that describes an open deal, what a snapshot freezes of it.
SELECT payload, texts['Deal_Name'] AS deal_name, coalesce(clean, texts['Stage']) AS stage,
       texts['Pipeline'] AS pipeline,
       numbers['Amount'] / nullif(numbers['Exchange_Rate'], 0) AS amount_inr,
       numbers['Probability'] AS probability, dates['Closing_Date'] AS closing_date,
       labels['Owner'] AS owner_name
FROM payload_fields LEFT JOIN funnel_stages ON raw = texts['Stage']
WHERE texts['Stage'] NOT IN ('Closed Won', 'Closed Lost')
