SELECT fiscal_year, replace(fiscal_year_field, ' ', '') AS entered_year, count(*) AS deals,
       fiscal_year = entered_year AS agrees
FROM typed_deals
GROUP BY 1, 2
