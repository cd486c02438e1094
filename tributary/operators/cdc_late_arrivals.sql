-- Changes whose first landing came after that of some later-committed change.
WITH ch AS (
  SELECT header__change_seq AS s, OrderID AS k, header__change_oper AS o,
         header__timestamp AS ts, landed_at AS fl
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn FROM cdc_landing) WHERE rn = 1) c
), sc AS (
  SELECT *,
    min(fl) OVER (ORDER BY s ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min,
    min(fl) OVER (PARTITION BY k ORDER BY s ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS key_min
  FROM ch
)
SELECT s AS change_seq, k AS order_id, o AS oper, ts AS commit_at, fl AS first_landed_at,
       (epoch_us(fl) - epoch_us(ts)) / 1e6 AS delay_seconds,
       coalesce(key_min < fl, false) AS overtaken_same_order
FROM sc WHERE later_min < fl
