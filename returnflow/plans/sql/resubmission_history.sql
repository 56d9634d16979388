-- Filer-periods submitted in more than one file, with first and last arrival.
WITH rows AS (
  SELECT 'atm_distribution' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM atm_returns
  UNION ALL SELECT 'pos_distribution' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM pos_returns
  UNION ALL SELECT 'internet_banking' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM internet_returns
  UNION ALL SELECT 'card_transactions' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM card_returns
  UNION ALL SELECT 'mno_balances' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM mno_returns
  UNION ALL SELECT 'mobile_banking' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM mobile_returns
  UNION ALL SELECT 'money_remittance' AS dataset_type, INSTITUTIONCODE, _source_file, _ingested_at, REPORTINGDATE AS d FROM remittance_returns
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS p FROM rows
)
SELECT dataset_type, INSTITUTIONCODE, CAST(date_trunc('month', p) AS DATE) AS period_month,
  count(DISTINCT _source_file) AS files, min(_ingested_at) AS first_ingested, max(_ingested_at) AS last_ingested,
  count(*) AS rows
FROM parsed
WHERE INSTITUTIONCODE IS NOT NULL AND p IS NOT NULL AND p <= DATE '2026-01-31'
GROUP BY ALL
HAVING count(DISTINCT _source_file) >= 2
