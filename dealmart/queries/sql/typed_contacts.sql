SELECT id,
       texts['Full_Name'] AS full_name,
       texts['Email'] AS email,
       texts['Title'] AS title,
       texts['Department'] AS department,
       labels['Account_Name'] AS account_name,
       ids['Account_Name'] AS account_id,
       texts['Lead_Source'] AS lead_source,
       labels['Owner'] AS owner_name,
       times['Created_Time'] AS created_time,
       modified_time,
       extracted_at
FROM live_records
WHERE module = 'Contacts'
