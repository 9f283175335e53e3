-- Members with two or more distinct ballot rows in one roll call.
SELECT member_id, roll_call_id, CAST(count(*) AS BIGINT) AS ballots
FROM (SELECT DISTINCT * FROM ballots)
GROUP BY member_id, roll_call_id HAVING count(*) > 1
