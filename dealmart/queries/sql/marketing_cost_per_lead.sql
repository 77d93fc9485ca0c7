SELECT strftime(CASE module WHEN 'Campaigns' THEN dates['Start_Date']
                            WHEN 'Leads' THEN dates['Created_Time']
                            ELSE dates['Spent_On']
                END, '%Y-%m') AS month,
       coalesce(round(sum(numbers['Actual_Cost']::DECIMAL(38, 7))
           FILTER (module = 'Campaigns'), 2), 0)::DOUBLE AS campaign_cost,
       coalesce(round(sum(numbers['Spend']::DECIMAL(38, 7))
           FILTER (module = 'Marketing_Expense'), 2), 0)::DOUBLE AS other_expenses,
       count(*) FILTER (module = 'Leads') AS leads,
       count(*) FILTER (module = 'Leads' AND texts['Converted__s'] = 'true') AS converted,
       (campaign_cost + other_expenses) / nullif(leads, 0) AS cost_per_lead,
       (campaign_cost + other_expenses) / nullif(converted, 0) AS cost_per_conversion
FROM live_records
WHERE module IN ('Campaigns', 'Marketing_Expense', 'Leads')
GROUP BY 1
