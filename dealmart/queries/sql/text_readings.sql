-- Every text that may be read as a number or a time, with what it then means.
SELECT content,
       CASE WHEN regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(content AS DOUBLE) END AS number,
       try_strptime(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00'),
                    '%Y-%m-%d %H:%M:%S')
           - to_hours(coalesce(try_cast(part.sign || part.hours AS INT), 0))
           - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INT), 0)) AS instant
FROM (
    SELECT content,
           regexp_extract(
               content,
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']
           ) AS part
    FROM (
        SELECT content FROM payload_members
        UNION SELECT modified_time FROM crm_records
        UNION SELECT extracted_at FROM crm_records
        UNION SELECT received_at FROM api_pages
        UNION SELECT started_at FROM sync_runs
        UNION SELECT sent_at FROM api_requests
        UNION SELECT watermark FROM sync_state
    )
)
