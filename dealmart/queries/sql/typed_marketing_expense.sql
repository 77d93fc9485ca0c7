SELECT id, texts['Name'] AS name, labels['Owner'] AS owner_name, payload AS raw_payload,
       modified_time
FROM live_records
WHERE module = 'Marketing_Expense'
