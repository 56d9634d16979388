-- Files whose rows were loaded more than once, as exact duplicate rows.
WITH per_file AS (
  SELECT 'atm_distribution' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM atm_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM atm_returns t1 GROUP BY _source_file
  UNION ALL SELECT 'pos_distribution' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM pos_returns t1 GROUP BY _source_file
  UNION ALL SELECT 'internet_banking' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM internet_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM internet_returns t1 GROUP BY _source_file
  UNION ALL SELECT 'card_transactions' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM card_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM card_returns t1 GROUP BY _source_file
  UNION ALL SELECT 'mno_balances' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mno_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM mno_returns t1 GROUP BY _source_file
  UNION ALL SELECT 'mobile_banking' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mobile_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM mobile_returns t1 GROUP BY _source_file
  UNION ALL SELECT 'money_remittance' AS dataset_type, _source_file, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM remittance_returns t2 WHERE t2._source_file = t1._source_file)) AS distinct_rows FROM remittance_returns t1 GROUP BY _source_file
)
SELECT dataset_type, _source_file, total_rows, distinct_rows, total_rows - distinct_rows AS repeated
FROM per_file WHERE total_rows > distinct_rows
