-- One row per well-formed payload, with a map from field name to value for each way of reading.
SELECT payload,
       map_from_entries(list((field, content))) AS texts,
       map_from_entries(list((field, number))) AS numbers,
       map_from_entries(list((field, instant))) AS times,
       map_from_entries(list((field, instant::DATE))) AS dates,
       map_from_entries(list((field, CASE WHEN instant IS NOT NULL THEN printf(
           'FY%d-%02d', year(instant - INTERVAL 3 MONTH), year(instant + INTERVAL 9 MONTH) % 100
       ) END))) AS fiscal_years,
       map_from_entries(list((field, lookup_id))) AS ids,
       map_from_entries(list((field, lookup_name))) AS labels
FROM payload_members LEFT JOIN text_readings USING (content)
GROUP BY payload
