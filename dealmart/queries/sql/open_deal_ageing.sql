SELECT deal_id, max(day) AS as_of, last(stage ORDER BY day) AS stage,
       (max(day) - max(day) FILTER (is_first OR has_moved))::INT AS days_in_stage,
       bool_or(has_moved AND NOT is_first) AS seen_moving,
       count(*) FILTER (slip > 0) AS slips,
       coalesce(sum(slip) FILTER (slip > 0), 0)::BIGINT AS days_slipped,
       last(closing_date ORDER BY day) < max(day) AS is_overdue
FROM (
    SELECT *, max(day) OVER () AS final_day,
           row_number() OVER days_of_deal = 1 AS is_first,
           stage IS DISTINCT FROM lag(stage) OVER days_of_deal AS has_moved,
           closing_date - lag(closing_date) OVER days_of_deal AS slip
    FROM (SELECT *, try_cast(snapshot_date AS DATE) AS day FROM deal_snapshots)
    WHERE day::TEXT = snapshot_date
    WINDOW days_of_deal AS (PARTITION BY deal_id ORDER BY day)
)
GROUP BY deal_id
HAVING max(day) = max(final_day)
