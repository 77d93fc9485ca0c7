SELECT snapshot_date, s.pipeline, count(*) AS open_deals,
       round(sum(s.weighted), 2)::DOUBLE AS weighted_inr,
       count(*) FILTER (is_won = 1) AS now_won,
       count(*) FILTER (is_lost = 1) AS now_lost,
       count(*) FILTER (is_open = 1) AS still_open,
       count(*) - count(stage_raw) AS untraced,
       round(sum(d.rupees) FILTER (is_won = 1), 2)::DOUBLE AS won_inr
FROM valued_snapshots s LEFT JOIN valued_deals d ON d.id = s.deal_id
GROUP BY ALL
