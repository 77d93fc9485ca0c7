SELECT module, field, data_type, count(content) AS filled,
       count(content) FILTER (
           CASE data_type
               WHEN 'number' THEN number IS NULL
               WHEN 'flag' THEN content NOT IN ('true', 'false')
               WHEN 'lookup' THEN kind != 'OBJECT'
               ELSE instant IS NULL
           END
       ) AS unreadable
FROM (SELECT module, api_name AS field, data_type FROM field_catalog)
LEFT JOIN live_members USING (module, field)
WHERE data_type IN ('number', 'flag', 'date', 'time', 'lookup')
GROUP BY ALL
