-- uses: member_upsert_from_stage
WITH upserted AS (SELECT * EXCLUDE (outcome) FROM member_upsert_from_stage),
added AS (FROM upserted EXCEPT ALL FROM customer_loyalty),
removed AS (FROM customer_loyalty EXCEPT ALL FROM upserted)
SELECT *, count(*) AS copies
FROM (SELECT *, 'INSERT' AS change_action,
             customer_id IN (SELECT customer_id FROM removed) AS is_update
      FROM added
      UNION ALL SELECT *, 'DELETE', customer_id IN (SELECT customer_id FROM added) FROM removed)
GROUP BY ALL
