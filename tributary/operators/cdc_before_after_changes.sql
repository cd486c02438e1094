-- Column-level differences between each update and its before image (sequence one lower).
WITH b AS (SELECT DISTINCT * EXCLUDE (landed_file, landed_at) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn FROM cdc_landing) WHERE rn = 1) c WHERE header__change_oper = 'B'),
u AS (SELECT DISTINCT * EXCLUDE (landed_file, landed_at) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY header__change_seq ORDER BY landed_at, landed_file) AS rn FROM cdc_landing) WHERE rn = 1) c WHERE header__change_oper = 'U'),
j AS (
  SELECT u.header__change_seq AS change_seq, u.OrderID AS order_id,
    [
      {'c': 'customer_id', 'b': CAST(b.CustomerID AS VARCHAR), 'a': CAST(u.CustomerID AS VARCHAR), 'x': b.CustomerID IS DISTINCT FROM u.CustomerID},
      {'c': 'order_status', 'b': b.OrderStatus, 'a': u.OrderStatus, 'x': b.OrderStatus IS DISTINCT FROM u.OrderStatus},
      {'c': 'order_total', 'b': CAST(b.OrderTotal AS VARCHAR), 'a': CAST(u.OrderTotal AS VARCHAR), 'x': b.OrderTotal IS DISTINCT FROM u.OrderTotal},
      {'c': 'currency_code', 'b': b.CurrencyCode, 'a': u.CurrencyCode, 'x': b.CurrencyCode IS DISTINCT FROM u.CurrencyCode},
      {'c': 'ship_country', 'b': b.ShipCountry, 'a': u.ShipCountry, 'x': b.ShipCountry IS DISTINCT FROM u.ShipCountry},
      {'c': 'notes', 'b': b.Notes, 'a': u.Notes, 'x': b.Notes IS DISTINCT FROM u.Notes},
      {'c': 'modified_by', 'b': b.ModifiedBy, 'a': u.ModifiedBy, 'x': b.ModifiedBy IS DISTINCT FROM u.ModifiedBy},
      {'c': 'last_modified', 'b': rtrim(rtrim(strftime(b.LastModified, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'),
       'a': rtrim(rtrim(strftime(u.LastModified, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'), 'x': b.LastModified IS DISTINCT FROM u.LastModified}
    ] AS d
  FROM u JOIN b ON b.OrderID = u.OrderID
   AND CAST(b.header__change_seq AS DECIMAL(38,0)) + 1 = CAST(u.header__change_seq AS DECIMAL(38,0))
)
SELECT change_seq, e.c AS column_name, order_id, e.b AS before_value, e.a AS after_value
FROM (SELECT change_seq, order_id, unnest(d) AS e FROM j) WHERE e.x
