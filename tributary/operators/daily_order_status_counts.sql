-- Orders in each status at the end of every UTC day, worked out day by day.
WITH changes AS (
  SELECT *, CAST(timezone('UTC', header__timestamp) AS DATE) AS committed
  FROM cdc_landing WHERE header__change_oper IN ('I', 'U', 'D')
), days AS (
  SELECT CAST(unnest(generate_series(min(timezone('UTC', header__timestamp))::DATE, max(timezone('UTC', header__timestamp))::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM cdc_landing
), ends AS (
  SELECT day, OrderID,
         arg_max({'oper': header__change_oper, 'status': OrderStatus},
                 {'seq': header__change_seq, 'landed': -epoch_us(landed_at)}) AS last
  FROM days JOIN changes ON committed <= day
  GROUP BY day, OrderID
)
SELECT day, lower(trim(last.status)) AS status, count(*) AS orders
FROM ends WHERE last.oper <> 'D' GROUP BY ALL
