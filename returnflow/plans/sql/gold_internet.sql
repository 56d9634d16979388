-- Monthly internet_banking totals per institution and category (run-time column left out).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(CASE WHEN replace(trim(DOMESTIC_CUSTOMER), ',', '') = '-' THEN '0' ELSE replace(trim(DOMESTIC_CUSTOMER), ',', '') END AS DECIMAL(20,2)) AS p_DOMESTIC_CUSTOMER,
    TRY_CAST(CASE WHEN replace(trim(DOMESTIC_VOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(DOMESTIC_VOLUME), ',', '') END AS DECIMAL(20,2)) AS p_DOMESTIC_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(DOMESTIC_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(DOMESTIC_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_DOMESTIC_VALUE,
    TRY_CAST(CASE WHEN replace(trim(INT_CUSTOMER), ',', '') = '-' THEN '0' ELSE replace(trim(INT_CUSTOMER), ',', '') END AS DECIMAL(20,2)) AS p_INT_CUSTOMER,
    TRY_CAST(CASE WHEN replace(trim(INT_VOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(INT_VOLUME), ',', '') END AS DECIMAL(20,2)) AS p_INT_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(INT_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(INT_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_INT_VALUE
  FROM internet_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_DOMESTIC_VOLUME < 0 THEN 'Negative DOMESTIC_VOLUME' END, CASE WHEN p_DOMESTIC_VALUE < 0 THEN 'Negative DOMESTIC_VALUE' END, CASE WHEN p_INT_VOLUME < 0 THEN 'Negative INT_VOLUME' END, CASE WHEN p_INT_VALUE < 0 THEN 'Negative INT_VALUE' END, CASE WHEN p_DOMESTIC_VOLUME IS NULL THEN 'Non-numeric DOMESTIC_VOLUME' END, CASE WHEN p_DOMESTIC_VALUE IS NULL THEN 'Non-numeric DOMESTIC_VALUE' END, CASE WHEN p_INT_VOLUME IS NULL THEN 'Non-numeric INT_VOLUME' END, CASE WHEN p_INT_VALUE IS NULL THEN 'Non-numeric INT_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, CATEGORY ASC NULLS FIRST, DOMESTIC_CUSTOMER ASC NULLS FIRST, DOMESTIC_VOLUME ASC NULLS FIRST, DOMESTIC_VALUE ASC NULLS FIRST, INT_CUSTOMER ASC NULLS FIRST, INT_VOLUME ASC NULLS FIRST, INT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(CATEGORY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
  p_DOMESTIC_CUSTOMER AS domestic_customer,
  p_DOMESTIC_VOLUME AS domestic_volume,
  p_DOMESTIC_VALUE AS domestic_value,
  p_INT_CUSTOMER AS int_customer,
  p_INT_VOLUME AS int_volume,
  p_INT_VALUE AS int_value,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'internet_banking' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1)
SELECT institution_id, CAST(date_trunc('month', date) AS DATE) AS month, category,
  CAST(sum(domestic_customer) AS DECIMAL(30,2)) AS total_domestic_customer,
  CAST(sum(domestic_volume) AS DECIMAL(30,2)) AS total_domestic_volume,
  CAST(sum(domestic_value) AS DECIMAL(30,2)) AS total_domestic_value,
  CAST(sum(int_customer) AS DECIMAL(30,2)) AS total_int_customer,
  CAST(sum(int_volume) AS DECIMAL(30,2)) AS total_int_volume,
  CAST(sum(int_value) AS DECIMAL(30,2)) AS total_int_value,
  count(*) AS row_count, 'internet_banking' AS dataset_type
FROM silver
GROUP BY ALL
