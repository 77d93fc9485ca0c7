SELECT id AS deal_id, run_id AS from_run_id,
       lead(run_id) OVER (PARTITION BY id ORDER BY run_id NULLS FIRST) AS until_run_id, state.*
FROM (
    SELECT *
    FROM (
        SELECT DISTINCT ON (id, run_id) *
        FROM deal_events
        ORDER BY is_deletion DESC, page_no DESC, pos DESC
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY run_id NULLS FIRST)
)
QUALIFY NOT is_deletion
