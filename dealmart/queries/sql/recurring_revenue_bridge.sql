SELECT strftime(month, '%Y-%m') AS month,
       sum(opening) AS opening_inr,
       sum(IF(opening = 0 AND is_first, closing, 0)) AS new_inr,
       sum(IF(opening = 0 AND NOT is_first, closing, 0)) AS returned_inr,
       sum(IF(opening > 0, greatest(closing - opening, 0), 0)) AS expanded_inr,
       sum(IF(closing > 0, least(closing - opening, 0), 0)) AS contracted_inr,
       sum(IF(closing = 0, -opening, 0)) AS churned_inr,
       sum(closing) AS closing_inr,
       count(*) FILTER (closing > 0) AS accounts
FROM (
    SELECT month, coalesce(earlier.level, 0) AS opening, coalesce(later.level, 0) AS closing,
           month = min(month) OVER (PARTITION BY account_id) AS is_first
    FROM month_end_levels AS later
    FULL JOIN (
        SELECT account_id, month + INTERVAL 1 MONTH AS month, level FROM month_end_levels
    ) AS earlier USING (account_id, month)
)
GROUP BY 1
HAVING bool_or(opening != closing)
