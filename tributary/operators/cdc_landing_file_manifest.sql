-- Per landed file: counts, sequence and commit ranges, and whether it only re-delivers.
WITH first_at AS (SELECT header__change_seq, min(landed_at) AS fa FROM cdc_landing GROUP BY 1),
redel AS (
  SELECT f.landed_file, bool_and(fa.fa < f.landed_at) AS redelivery
  FROM (SELECT DISTINCT landed_file, landed_at, header__change_seq FROM cdc_landing) f
  JOIN first_at fa USING (header__change_seq) GROUP BY 1
)
SELECT c.landed_file, min(landed_at) AS landed_at, count(*) AS rows,
       count(DISTINCT header__change_seq) AS changes,
       count(*) FILTER (WHERE header__change_oper = 'I') AS i_rows,
       count(*) FILTER (WHERE header__change_oper = 'U') AS u_rows,
       count(*) FILTER (WHERE header__change_oper = 'B') AS b_rows,
       count(*) FILTER (WHERE header__change_oper = 'D') AS d_rows,
       min(header__change_seq) AS min_change_seq, max(header__change_seq) AS max_change_seq,
       min(header__timestamp) AS min_commit_at, max(header__timestamp) AS max_commit_at,
       any_value(r.redelivery) AS redelivery
FROM cdc_landing c JOIN redel r USING (landed_file) GROUP BY c.landed_file
