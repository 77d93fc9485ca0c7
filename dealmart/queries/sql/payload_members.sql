-- Every top-level member of every well-formed payload.
SELECT payload, member.key AS field, member.type AS kind, member.value ->> '$' AS content,
       CASE WHEN member.type = 'OBJECT' THEN member.value ->> 'id' END AS lookup_id,
       CASE WHEN member.type = 'OBJECT' THEN member.value ->> 'name' END AS lookup_name
FROM well_formed_payloads, json_each(payload) AS member
