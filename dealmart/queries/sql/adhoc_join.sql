SELECT billing_country, role, count(*) AS open_deals, round(sum(rupees), 2)::DOUBLE AS value_inr
FROM valued_deals d
JOIN typed_accounts a ON a.id = d.account_id
LEFT JOIN typed_users u ON u.id = d.owner_id
WHERE is_open = 1
GROUP BY ALL
