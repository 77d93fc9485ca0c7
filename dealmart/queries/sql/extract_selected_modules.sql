SELECT * FROM extract_incremental WHERE module IN ('Deals', 'Accounts')
UNION ALL
SELECT * FROM crm_records WHERE module NOT IN ('Deals', 'Accounts')
