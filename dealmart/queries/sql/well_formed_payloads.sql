SELECT payload
FROM (
    SELECT payload FROM crm_records
    UNION SELECT payload FROM change_feed
    UNION SELECT payload FROM crm_users
)
WHERE try(json_type(payload)) = 'OBJECT'
