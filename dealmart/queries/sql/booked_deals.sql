SELECT * FROM valued_deals WHERE stage_raw = 'Closed Won' AND closing_date IS NOT NULL
