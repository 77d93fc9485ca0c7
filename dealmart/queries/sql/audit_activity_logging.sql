SELECT activity_type, count(*) AS activities, count(DISTINCT owner_name) AS owners
FROM typed_activities
GROUP BY ALL
