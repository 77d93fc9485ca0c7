SELECT printf(
           'FY%d-%02d', year(start_date - INTERVAL 3 MONTH), year(start_date + INTERVAL 9 MONTH) % 100
       ) AS fiscal_year,
       campaign_type,
       count(*) AS campaigns,
       round(sum(planned), 2)::DOUBLE AS budget,
       round(sum(spent), 2)::DOUBLE AS cost,
       count(*) FILTER (spent > planned) AS overruns,
       round(sum(spent - planned) FILTER (spent > planned), 2)::DOUBLE AS overrun_cost,
       round(sum(spent) FILTER (planned IS NOT NULL), 2)::DOUBLE
           / nullif(round(sum(planned) FILTER (spent IS NOT NULL), 2), 0) AS cost_to_budget
FROM (
    SELECT *, budgeted_cost::DECIMAL(38, 7) AS planned, actual_cost::DECIMAL(38, 7) AS spent
    FROM typed_campaigns
)
GROUP BY 1, 2
