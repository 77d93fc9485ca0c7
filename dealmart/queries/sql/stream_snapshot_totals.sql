SELECT snapshot_date, pipeline, stage, count(*) AS open_deals,
       round(sum(rupees), 2)::DOUBLE AS value_inr, round(sum(weighted), 2)::DOUBLE AS weighted_inr
FROM valued_snapshots
GROUP BY ALL
