SELECT link.module || '.' || link.field AS link,
       count(r.id) AS records,
       count(r.id) FILTER (r.ids[link.field] IS NULL) AS unlinked,
       count(*) FILTER (t.is_deleted = 0) AS resolved,
       count(*) FILTER (t.is_deleted != 0) AS deleted,
       count(r.ids[link.field]) - count(t.id) AS absent
FROM (VALUES
    ('Deals', 'Owner', 'a user'),
    ('Leads', 'Owner', 'a user'),
    ('Accounts', 'Owner', 'a user'),
    ('Deals', 'Account_Name', 'Accounts'),
    ('Contacts', 'Account_Name', 'Accounts'),
    ('Leads', 'Converted_Account', 'Accounts'),
    ('DealHistory', 'Potential_Name', 'Deals'),
    ('Leads', 'Converted_Deal', 'Deals'),
    ('Leads', 'Converted_Contact', 'Contacts')
) AS link (module, field, target)
LEFT JOIN live_records r ON r.module = link.module
LEFT JOIN (
    SELECT module, id, is_deleted FROM crm_records UNION ALL SELECT 'a user', id, 0 FROM crm_users
) t ON t.module = link.target AND t.id = r.ids[link.field]
GROUP BY link.module, link.field
