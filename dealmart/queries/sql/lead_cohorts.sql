SELECT created_month, count(*) AS leads, sum(is_converted)::BIGINT AS converted,
       avg((converted_date - created_time::DATE)::DOUBLE) FILTER (is_converted = 1)
           AS mean_days_to_convert
FROM typed_leads
GROUP BY ALL
