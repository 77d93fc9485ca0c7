SELECT module, count(id) AS records,
       count(*) FILTER (is_deleted = 0) AS live,
       count(*) FILTER (is_deleted != 0) AS deleted,
       max(instant) FILTER (is_deleted = 0) AS last_modified
FROM crm_records
FULL JOIN known_modules USING (module)
LEFT JOIN text_readings ON content = modified_time
GROUP BY module
