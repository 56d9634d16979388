-- Monthly mno_balances totals per institution and company (run-time column left out).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(CASE WHEN replace(trim(ACCOUNT_BALANCE), ',', '') = '-' THEN '0' ELSE replace(trim(ACCOUNT_BALANCE), ',', '') END AS DECIMAL(20,2)) AS p_ACCOUNT_BALANCE,
    TRY_CAST(CASE WHEN replace(trim(INTEREST), ',', '') = '-' THEN '0' ELSE replace(trim(INTEREST), ',', '') END AS DECIMAL(20,2)) AS p_INTEREST
  FROM mno_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_ACCOUNT_BALANCE < 0 THEN 'Negative ACCOUNT_BALANCE' END, CASE WHEN p_INTEREST < 0 THEN 'Negative INTEREST' END, CASE WHEN p_ACCOUNT_BALANCE IS NULL THEN 'Non-numeric ACCOUNT_BALANCE' END, CASE WHEN p_INTEREST IS NULL THEN 'Non-numeric INTEREST' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END,
      CASE WHEN ACCOUNT_BALANCE IS NOT NULL AND INTEREST IS NOT NULL AND ((trim(ACCOUNT_BALANCE) = '-') <> (trim(INTEREST) = '-')) THEN 'Inconsistent dash values between ACCOUNT_BALANCE and INTEREST' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, COMPANY ASC NULLS FIRST, ACCOUNT_BALANCE ASC NULLS FIRST, INTEREST ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(COMPANY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS company,
  p_ACCOUNT_BALANCE AS account_balance,
  p_INTEREST AS interest,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'mno_balances' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1)
SELECT institution_id, CAST(date_trunc('month', date) AS DATE) AS month, company,
  CAST(sum(account_balance) AS DECIMAL(30,2)) AS total_account_balance,
  CAST(sum(interest) AS DECIMAL(30,2)) AS total_interest,
  count(*) AS row_count, 'mno_balances' AS dataset_type
FROM silver
GROUP BY ALL
