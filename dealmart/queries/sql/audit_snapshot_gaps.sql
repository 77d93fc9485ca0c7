SELECT day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS days_missing
FROM (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day
    FROM (
        SELECT DISTINCT try_cast(snapshot_date AS DATE) AS day
        FROM deal_snapshots
        WHERE regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d')
    )
)
WHERE next_day > day + 1
