-- Monthly mobile_banking totals per institution and category (run-time column left out).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(NUMBER_OF_CUSTOMER AS DECIMAL(20,2)) AS p_NUMBER_OF_CUSTOMER,
    TRY_CAST(TRANS_VOLUME AS DECIMAL(20,2)) AS p_TRANS_VOLUME,
    TRY_CAST(TRANS_VALUE AS DECIMAL(20,2)) AS p_TRANS_VALUE
  FROM mobile_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_TRANS_VOLUME < 0 THEN 'Negative TRANS_VOLUME' END, CASE WHEN p_TRANS_VALUE < 0 THEN 'Negative TRANS_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line, array_to_string(list_transform(string_split(trim(CATEGORY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, CATEGORY ASC NULLS FIRST, NUMBER_OF_CUSTOMER ASC NULLS FIRST, TRANS_VOLUME ASC NULLS FIRST, TRANS_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(CATEGORY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
  p_NUMBER_OF_CUSTOMER AS number_of_customer,
  p_TRANS_VOLUME AS trans_volume,
  p_TRANS_VALUE AS trans_value,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'mobile_banking' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1)
SELECT institution_id, CAST(date_trunc('month', date) AS DATE) AS month, category,
  CAST(sum(number_of_customer) AS DECIMAL(30,2)) AS total_number_of_customer,
  CAST(sum(trans_volume) AS DECIMAL(30,2)) AS total_trans_volume,
  CAST(sum(trans_value) AS DECIMAL(30,2)) AS total_trans_value,
  count(*) AS row_count, 'mobile_banking' AS dataset_type
FROM silver
GROUP BY ALL
