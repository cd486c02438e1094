-- Current rows of the replicated table: latest I/U/D change per order, deletes removed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY header__change_seq DESC, landed_at, landed_file) AS rn
  FROM cdc_landing WHERE header__change_oper IN ('I', 'U', 'D')
)
SELECT OrderID AS order_id, CustomerID AS customer_id, OrderStatus AS order_status,
       OrderTotal AS order_total, CurrencyCode AS currency_code, ShipCountry AS ship_country,
       Notes AS notes, ModifiedBy AS modified_by, LastModified AS last_modified,
       header__change_seq AS last_change_seq, header__timestamp AS last_commit_at
FROM ranked WHERE rn = 1 AND header__change_oper <> 'D'
