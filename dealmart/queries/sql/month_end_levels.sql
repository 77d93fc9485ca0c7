-- By brute force, each account's annual revenue at the end of every month in which it has any.
SELECT account_id, month, sum(round_even(amount_inr * 365 / (ends_on - starts_on + 1), 0)) AS level
FROM won_subscriptions,
     generate_series(date_trunc('month', starts_on), ends_on, INTERVAL 1 MONTH) AS months(month)
WHERE amount_inr > 0 AND last_day(month) <= ends_on
GROUP BY account_id, month
HAVING level > 0
