SELECT (row_number() OVER (ORDER BY count(*) DESC, lead_source))::INT AS place,
       lead_source, count(*) AS leads
FROM typed_leads
WHERE lead_source IS NOT NULL
GROUP BY lead_source
QUALIFY place <= 10
