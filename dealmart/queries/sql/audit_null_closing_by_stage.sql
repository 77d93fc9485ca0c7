SELECT stage, count(*) - count(closing_date) AS deals
FROM typed_deals
GROUP BY stage
HAVING deals > 0
