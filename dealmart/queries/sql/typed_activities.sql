SELECT module AS activity_type,
       id,
       coalesce(texts['Subject'], texts['Event_Title']) AS subject,
       texts['Status'] AS status,
       labels['Owner'] AS owner_name,
       labels['Who_Id'] AS related_contact,
       labels['What_Id'] AS related_record,
       coalesce(dates['Due_Date'], dates['Call_Start_Time'], dates['Start_DateTime'])
           AS activity_date,
       texts['Call_Duration'] AS call_duration,
       times['Created_Time'] AS created_time,
       modified_time
FROM live_records
WHERE module IN ('Tasks', 'Calls', 'Events')
