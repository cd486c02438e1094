-- Per source transaction: distinct changes, orders, counts by operation, commit span.
WITH ch AS (
  SELECT DISTINCT header__transaction_id AS t, header__change_seq AS s, header__change_oper AS o,
         OrderID AS k, header__timestamp AS ts
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn FROM cdc_landing) WHERE rn = 1) c WHERE header__change_oper IN ('I', 'U', 'D')
)
SELECT t AS transaction_id, count(*) AS changes, count(DISTINCT k) AS orders,
       count(*) FILTER (WHERE o = 'I') AS inserts, count(*) FILTER (WHERE o = 'U') AS updates,
       count(*) FILTER (WHERE o = 'D') AS deletes, min(ts) AS first_commit_at, max(ts) AS last_commit_at
FROM ch GROUP BY t
