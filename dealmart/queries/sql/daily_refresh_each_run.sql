WITH days AS (
    SELECT snapshot_date, max(run_id) AS after_run
    FROM (
        SELECT run_id, left(min(started_at), 10) AS snapshot_date
        FROM sync_runs
        GROUP BY run_id
        HAVING count(finished_at) = count(*)
    )
    GROUP BY snapshot_date
)
SELECT snapshot_date, count(*) AS open_deals,
       round(sum(amount_inr::DECIMAL(38, 7)), 2)::DOUBLE AS value_inr,
       round(sum((amount_inr * coalesce(probability, 0) / 100)::DECIMAL(38, 7)), 2)::DOUBLE
           AS weighted_inr
FROM (
    SELECT snapshot_date, amount_inr, probability
    FROM deal_snapshots ANTI JOIN days USING (snapshot_date)
    UNION ALL
    SELECT snapshot_date, amount_inr, probability
    FROM records_after_runs JOIN days USING (after_run) JOIN open_positions USING (payload)
    WHERE module = 'Deals' AND live
)
GROUP BY snapshot_date
