-- Live stored deals, pulled versions and deletions. The last have no state.
SELECT id, run_id, false AS is_deletion, page_no, pos, {
           stage: coalesce(clean, texts['Stage']),
           pipeline: texts['Pipeline'],
           owner_id: ids['Owner'],
           amount_inr: numbers['Amount'] / nullif(numbers['Exchange_Rate'], 0),
           closing_date: dates['Closing_Date']
       } AS state
FROM record_versions
LEFT JOIN payload_fields USING (payload)
LEFT JOIN funnel_stages ON raw = texts['Stage']
WHERE module = 'Deals' AND is_deleted = 0
UNION ALL BY NAME
SELECT id, run_id, true AS is_deletion FROM usable_deletions WHERE module = 'Deals'
