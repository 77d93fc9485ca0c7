SELECT id,
       texts['Full_Name'] AS full_name,
       texts['Company'] AS company,
       texts['Email'] AS email,
       texts['Lead_Status'] AS lead_status,
       texts['Lead_Source'] AS lead_source,
       texts['Industry'] AS industry,
       texts['City'] AS city,
       texts['Country'] AS country,
       labels['Owner'] AS owner_name,
       ids['Owner'] AS owner_id,
       (texts['Converted__s'] IS NOT DISTINCT FROM 'true')::INT AS is_converted,
       dates['Converted_Date_Time'] AS converted_date,
       ids['Converted_Deal'] AS converted_deal_id,
       ids['Converted_Account'] AS converted_account_id,
       ids['Converted_Contact'] AS converted_contact_id,
       times['Created_Time'] AS created_time,
       strftime(created_time, '%Y-%m') AS created_month,
       modified_time,
       extracted_at
FROM live_records
WHERE module = 'Leads'
