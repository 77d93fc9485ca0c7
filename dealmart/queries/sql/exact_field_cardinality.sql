SELECT module, field, count(content) AS filled, count(DISTINCT content) AS distinct_values
FROM (SELECT module, api_name AS field FROM field_catalog WHERE data_type = 'text')
LEFT JOIN live_members USING (module, field)
GROUP BY ALL
