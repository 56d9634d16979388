-- How reporting dates are written per dataset, and how many parse or lie in the future.
WITH rows AS (
  SELECT 'atm_distribution' AS dataset_type, REPORTINGDATE AS d FROM atm_returns
  UNION ALL SELECT 'pos_distribution' AS dataset_type, REPORTINGDATE AS d FROM pos_returns
  UNION ALL SELECT 'internet_banking' AS dataset_type, REPORTINGDATE AS d FROM internet_returns
  UNION ALL SELECT 'card_transactions' AS dataset_type, REPORTINGDATE AS d FROM card_returns
  UNION ALL SELECT 'mno_balances' AS dataset_type, REPORTINGDATE AS d FROM mno_returns
  UNION ALL SELECT 'mobile_banking' AS dataset_type, REPORTINGDATE AS d FROM mobile_returns
  UNION ALL SELECT 'money_remittance' AS dataset_type, REPORTINGDATE AS d FROM remittance_returns
),
parsed AS (
  SELECT dataset_type,
    CASE WHEN d IS NULL THEN 'null'
         WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'us'
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso' ELSE 'other' END AS format,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS p
  FROM rows
)
SELECT dataset_type, format, count(*) AS rows, count(p) AS parsed,
  count(*) FILTER (WHERE p > DATE '2026-01-31') AS future
FROM parsed GROUP BY ALL
