SELECT pipeline,
       printf('FY%d-%02d', year(ends_on - INTERVAL 3 MONTH), year(ends_on + INTERVAL 9 MONTH) % 100)
           AS fiscal_year,
       count(*) FILTER (outcome = 'renewed') AS renewed,
       round(sum(rupees) FILTER (outcome = 'renewed'), 2)::DOUBLE AS renewed_inr,
       count(*) FILTER (outcome = 'lapsed') AS lapsed,
       round(sum(rupees) FILTER (outcome = 'lapsed'), 2)::DOUBLE AS lapsed_inr,
       count(*) FILTER (outcome = 'pending') AS pending,
       round(sum(rupees) FILTER (outcome = 'pending'), 2)::DOUBLE AS pending_inr,
       renewed / nullif(renewed + lapsed, 0) AS renewal_rate
FROM (
    SELECT *, CASE
        WHEN EXISTS (
            SELECT 1 FROM won_subscriptions later
            WHERE later.account_id = s.account_id
              AND later.pipeline IS NOT DISTINCT FROM s.pipeline
              AND later.starts_on > s.starts_on AND abs(later.starts_on - s.ends_on) <= 60
        ) THEN 'renewed'
        WHEN ends_on + 60 < (
            SELECT max(instant::DATE) FROM crm_records JOIN text_readings ON content = extracted_at
        ) THEN 'lapsed'
        ELSE 'pending'
    END AS outcome
    FROM won_subscriptions s
)
GROUP BY 1, 2
