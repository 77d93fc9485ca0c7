SELECT account_id, revenue::DOUBLE AS revenue_inr, so_far / overall AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B'
            ELSE 'C'
       END AS tier
FROM (
    SELECT account_id, round(sum(rupees), 2) AS revenue,
           sum(revenue) OVER (ORDER BY revenue DESC, account_id) AS so_far,
           sum(revenue) OVER () AS overall
    FROM valued_deals
    WHERE is_won = 1 AND account_id IS NOT NULL
    GROUP BY account_id
    HAVING revenue > 0
)
