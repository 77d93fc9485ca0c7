SELECT id AS account_id, account_name, industry
FROM typed_accounts a
WHERE EXISTS (SELECT 1 FROM typed_deals d WHERE d.account_id = a.id AND is_won = 1)
  AND NOT EXISTS (SELECT 1 FROM typed_deals d WHERE d.account_id = a.id AND is_open = 1)
