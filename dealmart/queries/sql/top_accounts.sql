SELECT (row_number() OVER (ORDER BY round(sum(rupees), 2) DESC NULLS LAST, account_id))::INT AS place,
       account_id, any_value(a.account_name) AS account_name,
       count(*) AS deals_won, round(sum(rupees), 2)::DOUBLE AS revenue_inr
FROM valued_deals d LEFT JOIN typed_accounts a ON a.id = d.account_id
WHERE is_won = 1 AND account_id IS NOT NULL
GROUP BY account_id
QUALIFY place <= 20
