-- ATM totals by month and region, with month subtotals and a grand total.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(NUMBEROFATM AS DECIMAL(20,2)) AS p_NUMBEROFATM,
    TRY_CAST(CASE WHEN replace(trim(TRANSACTIONVOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(TRANSACTIONVOLUME), ',', '') END AS DECIMAL(20,2)) AS p_TRANSACTIONVOLUME,
    TRY_CAST(CASE WHEN replace(trim(AMOUNT_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(AMOUNT_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_AMOUNT_VALUE
  FROM atm_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_TRANSACTIONVOLUME < 0 THEN 'Negative value in TRANSACTIONVOLUME' END, CASE WHEN p_AMOUNT_VALUE < 0 THEN 'Negative value in AMOUNT_VALUE' END, CASE WHEN p_TRANSACTIONVOLUME IS NULL THEN 'Non-numeric TRANSACTIONVOLUME' END, CASE WHEN p_AMOUNT_VALUE IS NULL THEN 'Non-numeric AMOUNT_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, REGION ASC NULLS FIRST, NUMBEROFATM ASC NULLS FIRST, TRANSACTIONVOLUME ASC NULLS FIRST, AMOUNT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(REGION), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region,
  p_NUMBEROFATM AS number_of_atm,
  p_TRANSACTIONVOLUME AS trans_volume,
  p_AMOUNT_VALUE AS amount_value,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'atm_distribution' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1
),
rows AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, region, number_of_atm, trans_volume, amount_value FROM silver)
SELECT CASE grouping(month, region) WHEN 0 THEN 'month_region' WHEN 1 THEN 'month' ELSE 'all' END AS level,
  month, region, CAST(sum(number_of_atm) AS DECIMAL(30,2)) AS atms, CAST(sum(trans_volume) AS DECIMAL(30,2)) AS volume,
  CAST(sum(amount_value) AS DECIMAL(30,2)) AS value, count(*) AS rows
FROM rows GROUP BY ROLLUP (month, region)
