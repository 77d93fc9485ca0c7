SELECT owner_name, count(DISTINCT owner_id) AS owner_ids, count(*) AS deals
FROM typed_deals
GROUP BY owner_name
HAVING owner_name IS NOT NULL AND owner_ids >= 2
