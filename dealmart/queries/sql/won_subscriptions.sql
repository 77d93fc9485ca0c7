SELECT account_id, pipeline, amount_inr, rupees,
       subscription_start_date AS starts_on, subscription_end_date AS ends_on
FROM valued_deals
WHERE is_won = 1 AND account_id IS NOT NULL AND subscription_start_date <= subscription_end_date
