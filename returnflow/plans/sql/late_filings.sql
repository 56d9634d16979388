-- Files per dataset and period month, and how many arrived more than 30 days after the period end.
WITH rows AS (
  SELECT 'atm_distribution' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM atm_returns
  UNION ALL SELECT 'pos_distribution' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM pos_returns
  UNION ALL SELECT 'internet_banking' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM internet_returns
  UNION ALL SELECT 'card_transactions' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM card_returns
  UNION ALL SELECT 'mno_balances' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM mno_returns
  UNION ALL SELECT 'mobile_banking' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM mobile_returns
  UNION ALL SELECT 'money_remittance' AS dataset_type, _source_file, _ingested_at, REPORTINGDATE AS d FROM remittance_returns
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS p FROM rows
),
files AS (
  SELECT dataset_type, _source_file, max(CASE WHEN p <= DATE '2026-01-31' THEN p END) AS period_end,
    min(_ingested_at) AS first_in
  FROM parsed GROUP BY ALL
),
late AS (
  SELECT *, CAST(date_diff('day', period_end, CAST(timezone('UTC', first_in) AS DATE)) AS INTEGER) AS days_late
  FROM files WHERE period_end IS NOT NULL
)
SELECT dataset_type, CAST(date_trunc('month', period_end) AS DATE) AS period_month, count(*) AS files,
  count(*) FILTER (WHERE days_late > 30) AS late_files, max(days_late) AS max_days_late
FROM late GROUP BY ALL
