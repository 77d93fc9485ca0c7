SELECT fiscal_year, count(*) AS deals_won, round(sum(rupees), 2)::DOUBLE AS revenue_inr,
       round(avg(rupees)::DECIMAL(38, 7), 2)::DOUBLE AS avg_deal_inr
FROM (
    SELECT fiscal_years['Closing_Date'] AS fiscal_year,
           (numbers['Amount'] / nullif(numbers['Exchange_Rate'], 0))::DECIMAL(38, 7) AS rupees
    FROM extract_incremental JOIN payload_fields USING (payload)
    WHERE module = 'Deals' AND is_deleted = 0 AND texts['Stage'] = 'Closed Won'
)
WHERE fiscal_year IS NOT NULL
GROUP BY ALL
