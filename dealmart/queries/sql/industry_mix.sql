SELECT a.industry, count(*) AS deals_won, count(DISTINCT a.id) AS accounts,
       round(sum(rupees), 2)::DOUBLE AS revenue_inr
FROM valued_deals d LEFT JOIN typed_accounts a ON a.id = d.account_id
WHERE is_won = 1
GROUP BY ALL
