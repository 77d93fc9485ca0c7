SELECT module, field, count(kind) AS present, count(content) AS filled,
       count(content) / any_value(live) AS fill_rate,
       any_value(field_no) IS NOT NULL AS declared,
       coalesce(any_value(field_no) <= 50, false) AS requested
FROM live_members
FULL JOIN (SELECT module, api_name AS field, field_no FROM field_catalog) USING (module, field)
LEFT JOIN (
    SELECT module, count(*) AS live FROM crm_records WHERE is_deleted = 0 GROUP BY module
) USING (module)
GROUP BY module, field
