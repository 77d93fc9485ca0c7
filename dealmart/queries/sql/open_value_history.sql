SELECT snapshot_date, count(*) AS open_deals,
       round(sum(rupees), 2)::DOUBLE AS value_inr,
       round(sum(weighted), 2)::DOUBLE AS weighted_inr,
       round(sum(rupees) * 0.0000001, 2)::DOUBLE AS value_cr
FROM valued_snapshots
GROUP BY ALL
