SELECT first_seen.probability, count(*) AS deals,
       count(*) FILTER (is_open = 0) AS decided, count(*) FILTER (is_won = 1) AS won,
       100 * won / nullif(decided, 0) AS won_pct,
       first_seen.probability - won_pct AS overconfidence_pct
FROM (
    SELECT DISTINCT ON (deal_id) deal_id, probability
    FROM deal_snapshots
    WHERE probability IS NOT NULL
    ORDER BY snapshot_date
) AS first_seen
LEFT JOIN typed_deals ON id = deal_id
GROUP BY 1
