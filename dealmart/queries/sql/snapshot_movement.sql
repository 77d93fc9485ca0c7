WITH pairs AS (
    SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
    FROM deal_snapshots
    GROUP BY snapshot_date
    QUALIFY day_before IS NOT NULL
), compared AS (
    SELECT day, day_before,
           earlier.snapshot_date IS NULL AS entered, later.snapshot_date IS NULL AS exited,
           NOT entered AND NOT exited AS stayed,
           later.stage IS DISTINCT FROM earlier.stage AS restaged,
           later.closing_date > earlier.closing_date AS slipped,
           coalesce(later.rupees, 0) - coalesce(earlier.rupees, 0) AS change
    FROM (SELECT * FROM valued_snapshots JOIN pairs ON snapshot_date = day) later
    FULL JOIN (SELECT * FROM valued_snapshots JOIN pairs ON snapshot_date = day_before) earlier
    USING (day, day_before, deal_id)
)
SELECT day AS snapshot_date, day_before AS previous_date,
       count(*) FILTER (entered) AS entered,
       count(*) FILTER (exited) AS exited,
       count(*) FILTER (stayed) AS stayed,
       count(*) FILTER (stayed AND restaged) AS stage_changed,
       count(*) FILTER (slipped) AS slipped,
       round(coalesce(sum(change) FILTER (entered), 0), 2)::DOUBLE AS entered_inr,
       round(coalesce(sum(-change) FILTER (exited), 0), 2)::DOUBLE AS exited_inr,
       round(coalesce(sum(change) FILTER (stayed), 0), 2)::DOUBLE AS repriced_inr
FROM compared
GROUP BY day, day_before
