-- Every invoice with the latest change of its order committed by the end of the invoice date (UTC).
WITH found AS (
  SELECT i.InvoiceID, i.OrderID, i.InvoiceDate, i.Amount, c.header__change_seq AS seq, c.header__change_oper AS op,
         c.OrderStatus, c.OrderTotal,
         row_number() OVER (PARTITION BY i.InvoiceID ORDER BY c.header__change_seq DESC NULLS LAST, c.landed_at, c.landed_file) AS rn
  FROM erp_invoices i LEFT JOIN cdc_landing c
    ON c.OrderID = i.OrderID AND c.header__change_oper IN ('I', 'U', 'D')
   AND c.header__timestamp < (i.InvoiceDate + 1)::TIMESTAMPTZ
)
SELECT InvoiceID AS invoice_id, OrderID AS order_id, InvoiceDate AS invoice_date, Amount AS amount,
       CASE WHEN OrderID IS NULL THEN NULL WHEN op IS NULL THEN 'not_seen' WHEN op = 'D' THEN 'deleted' ELSE 'current' END AS order_state,
       CASE WHEN op <> 'D' THEN seq END AS change_seq, CASE WHEN op <> 'D' THEN OrderStatus END AS order_status,
       CASE WHEN op <> 'D' THEN OrderTotal END AS order_total
FROM found WHERE rn = 1
