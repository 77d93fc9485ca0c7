SELECT '2026-04-06' AS as_of,
       count(*) FILTER (snapshot_date = '2026-04-06') AS open_deals,
       round(coalesce(sum(rupees) FILTER (snapshot_date = '2026-04-06'), 0) * 0.0000001, 2)::DOUBLE
           AS value_cr,
       count(DISTINCT snapshot_date) AS days,
       min(snapshot_date) AS first_day,
       max(snapshot_date) AS last_day
FROM valued_snapshots
