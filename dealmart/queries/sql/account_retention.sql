SELECT *,
       accounts / first(accounts) OVER cohort_years AS account_retention,
       revenue_inr / nullif(first(revenue_inr) OVER cohort_years, 0) AS revenue_retention
FROM (
    SELECT cohort, fiscal_year[3:-4]::INT - cohort[3:-4]::INT AS years_since,
           count(DISTINCT account_id) AS accounts, round(sum(rupees), 2)::DOUBLE AS revenue_inr
    FROM booked_deals
    JOIN (
        SELECT account_id, arg_min(fiscal_year, closing_date) AS cohort
        FROM booked_deals
        GROUP BY account_id
    ) USING (account_id)
    GROUP BY ALL
)
WINDOW cohort_years AS (PARTITION BY cohort ORDER BY years_since)
