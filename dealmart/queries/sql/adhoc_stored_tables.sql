SELECT deal.id AS deal_id, is_deleted, coalesce(notes, 0) AS notes, last_note_at,
       full_name AS last_note_by,
       (SELECT count(*) FROM deal_snapshots WHERE deal_id = deal.id) AS snapshot_days,
       (SELECT last_run_at FROM sync_state WHERE module = 'Notes') AS notes_synced_at
FROM crm_records deal
LEFT JOIN (
    SELECT ids['Parent_Id'] AS parent_id, ids['Owner'] AS owner_id,
           times['Created_Time'] AS last_note_at, count(*) OVER (PARTITION BY parent_id) AS notes
    FROM live_records
    WHERE module = 'Notes'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY parent_id ORDER BY last_note_at DESC NULLS LAST, id DESC
    )
) ON parent_id = deal.id
LEFT JOIN typed_users ON typed_users.id = owner_id
WHERE module = 'Deals'
