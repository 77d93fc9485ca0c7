SELECT lead_status, count(*) AS leads, count(*) / sum(count(*)) OVER () AS share
FROM typed_leads
GROUP BY lead_status
