SELECT d.id AS deal_id, owner_id, owner_name, u.id IS NOT NULL AS resolved,
       u.full_name AS user_name, u.role, u.status
FROM typed_deals d LEFT JOIN typed_users u ON u.id = d.owner_id
