WITH addresses AS (
    SELECT module, translate(
        trim(texts['Email'], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS email
    FROM live_records
), leads AS (
    SELECT email FROM addresses WHERE module = 'Leads' AND email != ''
), contacts AS (
    SELECT email FROM addresses WHERE module = 'Contacts' AND email != ''
)
SELECT email, 'both' AS found_in FROM (FROM leads INTERSECT FROM contacts)
UNION ALL SELECT email, 'leads_only' FROM (FROM leads EXCEPT FROM contacts)
UNION ALL SELECT email, 'contacts_only' FROM (FROM contacts EXCEPT FROM leads)
