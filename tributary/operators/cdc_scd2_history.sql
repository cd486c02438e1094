-- One row per I/U change: the version it opens, valid until the order's next change.
WITH ch AS (
  SELECT DISTINCT header__change_seq, header__change_oper, header__timestamp, OrderID, CustomerID,
         OrderStatus, OrderTotal, CurrencyCode, ShipCountry, Notes, ModifiedBy, LastModified
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn FROM cdc_landing) WHERE rn = 1) c WHERE header__change_oper IN ('I', 'U', 'D')
), nx AS (
  SELECT *, lead(header__timestamp) OVER (PARTITION BY OrderID ORDER BY header__change_seq) AS valid_to
  FROM ch
)
SELECT OrderID AS order_id, header__change_seq AS change_seq, header__timestamp AS valid_from,
       valid_to, valid_to IS NULL AS is_current, CustomerID AS customer_id,
       OrderStatus AS order_status, OrderTotal AS order_total, CurrencyCode AS currency_code,
       ShipCountry AS ship_country, Notes AS notes, ModifiedBy AS modified_by,
       LastModified AS last_modified
FROM nx WHERE header__change_oper IN ('I', 'U')
