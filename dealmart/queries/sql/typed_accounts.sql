SELECT id,
       texts['Account_Name'] AS account_name,
       texts['Industry'] AS industry,
       texts['Account_Type'] AS account_type,
       texts['Billing_City'] AS billing_city,
       texts['Billing_Country'] AS billing_country,
       texts['Website'] AS website,
       labels['Owner'] AS owner_name,
       ids['Owner'] AS owner_id,
       times['Created_Time'] AS created_time,
       modified_time,
       extracted_at
FROM live_records
WHERE module = 'Accounts'
