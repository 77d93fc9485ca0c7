SELECT module, id, payload, modified_time, extracted_at, is_deleted
FROM record_versions
QUALIFY row_number() OVER (
    PARTITION BY module, id
    ORDER BY modified_at DESC NULLS LAST, run_id DESC NULLS LAST, page_no DESC, pos DESC
) = 1
