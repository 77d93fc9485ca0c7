SELECT module, id,
       first(modified_at ORDER BY run_id DESC NULLS LAST, page_no DESC, pos DESC) AS kept_at,
       max(modified_at) AS newest_at,
       count(*) AS versions
FROM record_versions
GROUP BY module, id
HAVING kept_at < newest_at
