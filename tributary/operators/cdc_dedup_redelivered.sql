-- One row per change sequence: the copy that landed first, then the smallest file.
SELECT landed_file, landed_at, header__change_seq, header__change_oper, header__transaction_id,
       header__stream_position, header__timestamp, OrderID, CustomerID, OrderStatus, OrderTotal,
       CurrencyCode, ShipCountry, Notes, ModifiedBy, LastModified
FROM (
  SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn
  FROM cdc_landing
) WHERE rn = 1
