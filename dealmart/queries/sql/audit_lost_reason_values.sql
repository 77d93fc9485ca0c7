SELECT lost_reason_misused, count(*) AS deals, count(*) FILTER (is_lost = 1) AS deals_lost
FROM typed_deals
GROUP BY ALL
