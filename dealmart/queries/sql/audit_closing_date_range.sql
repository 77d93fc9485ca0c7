SELECT min(day) AS first_date, max(day) AS last_date, count(day) AS dated,
       count(*) FILTER (day IS NULL AND entered IS NOT NULL) AS unreadable,
       count(*) FILTER (entered IS NULL) AS missing
FROM (
    SELECT dates['Closing_Date'] AS day, texts['Closing_Date'] AS entered
    FROM live_records
    WHERE module = 'Deals'
)
