SELECT dates['Created_Time'] AS created_date, count(*) AS deals,
       count(*) / sum(count(*)) OVER () AS share
FROM live_records
WHERE module = 'Deals'
GROUP BY 1
