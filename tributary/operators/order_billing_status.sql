-- Invoiced and paid amounts of every current order, in the order's own currency.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY header__change_seq DESC, landed_at, landed_file) AS rn
  FROM cdc_landing WHERE header__change_oper IN ('I', 'U', 'D')
), orders AS (
  SELECT OrderID, CustomerID, upper(trim(CurrencyCode)) AS currency, OrderTotal
  FROM ranked WHERE rn = 1 AND header__change_oper <> 'D'
), matched AS (
  SELECT o.*, i.InvoiceID, i.Amount, i.IsPaid, coalesce(upper(trim(i.CurrencyCode)) = o.currency, false) AS same
  FROM orders o LEFT JOIN erp_invoices i ON i.OrderID = o.OrderID
)
SELECT OrderID AS order_id, any_value(CustomerID) AS customer_id, any_value(currency) AS currency,
       any_value(OrderTotal) AS order_total, count(InvoiceID) FILTER (same) AS invoices,
       coalesce(sum(Amount) FILTER (same), 0) AS invoiced_amount,
       coalesce(sum(Amount) FILTER (same AND IsPaid), 0) AS paid_amount,
       any_value(OrderTotal) - coalesce(sum(Amount) FILTER (same), 0) AS unbilled_amount,
       count(InvoiceID) FILTER (NOT same) AS other_currency_invoices
FROM matched GROUP BY OrderID
