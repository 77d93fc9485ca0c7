SELECT module, field, count(*) FILTER (was IS NULL) AS filled,
       count(*) FILTER (was != becomes) AS edited, count(*) FILTER (becomes IS NULL) AS cleared
FROM (
    SELECT module, id, field,
           max(content) FILTER (is_stored) AS was, max(content) FILTER (NOT is_stored) AS becomes
    FROM (
        SELECT module, id, unnest([true, false]) AS is_stored,
               unnest([held.payload, merged.payload]) AS payload
        FROM crm_records AS held JOIN extract_incremental AS merged USING (module, id)
    )
    JOIN payload_members USING (payload)
    GROUP BY module, id, field
)
WHERE was IS DISTINCT FROM becomes
GROUP BY module, field
