-- The ten orders with the most distinct I/U/D changes.
WITH ch AS (
  SELECT DISTINCT OrderID, header__change_seq FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn FROM cdc_landing) WHERE rn = 1) c
  WHERE header__change_oper IN ('I', 'U', 'D')
), per AS (SELECT OrderID, count(*) AS changes FROM ch GROUP BY OrderID)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, OrderID) AS INTEGER) AS rank,
       OrderID AS order_id, changes,
       changes / (SELECT count(*) FROM ch)::DOUBLE AS share
FROM per ORDER BY changes DESC, OrderID LIMIT 10
