-- Monthly pos_distribution totals per institution and region (run-time column left out).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(FOREX_NO_OF_POS AS DECIMAL(20,2)) AS p_FOREX_NO_OF_POS,
    TRY_CAST(CASE WHEN replace(trim(FOREX_TRANS_VOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(FOREX_TRANS_VOLUME), ',', '') END AS DECIMAL(20,2)) AS p_FOREX_TRANS_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(FOREX_AMOUNT_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(FOREX_AMOUNT_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_FOREX_AMOUNT_VALUE,
    TRY_CAST(LOCAL_NO_OF_POS AS DECIMAL(20,2)) AS p_LOCAL_NO_OF_POS,
    TRY_CAST(CASE WHEN replace(trim(LOCAL_TRANS_VOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(LOCAL_TRANS_VOLUME), ',', '') END AS DECIMAL(20,2)) AS p_LOCAL_TRANS_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(LOCAL_AMOUNT_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(LOCAL_AMOUNT_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_LOCAL_AMOUNT_VALUE
  FROM pos_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_FOREX_TRANS_VOLUME < 0 THEN 'Negative FOREX_TRANS_VOLUME' END, CASE WHEN p_FOREX_AMOUNT_VALUE < 0 THEN 'Negative FOREX_AMOUNT_VALUE' END, CASE WHEN p_LOCAL_TRANS_VOLUME < 0 THEN 'Negative LOCAL_TRANS_VOLUME' END, CASE WHEN p_LOCAL_AMOUNT_VALUE < 0 THEN 'Negative LOCAL_AMOUNT_VALUE' END, CASE WHEN p_FOREX_TRANS_VOLUME IS NULL THEN 'Non-numeric FOREX_TRANS_VOLUME' END, CASE WHEN p_FOREX_AMOUNT_VALUE IS NULL THEN 'Non-numeric FOREX_AMOUNT_VALUE' END, CASE WHEN p_LOCAL_TRANS_VOLUME IS NULL THEN 'Non-numeric LOCAL_TRANS_VOLUME' END, CASE WHEN p_LOCAL_AMOUNT_VALUE IS NULL THEN 'Non-numeric LOCAL_AMOUNT_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, REGION ASC NULLS FIRST, FOREX_NO_OF_POS ASC NULLS FIRST, FOREX_TRANS_VOLUME ASC NULLS FIRST, FOREX_AMOUNT_VALUE ASC NULLS FIRST, LOCAL_NO_OF_POS ASC NULLS FIRST, LOCAL_TRANS_VOLUME ASC NULLS FIRST, LOCAL_AMOUNT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(REGION), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region,
  p_FOREX_NO_OF_POS AS forex_no_of_pos,
  p_FOREX_TRANS_VOLUME AS forex_trans_volume,
  p_FOREX_AMOUNT_VALUE AS forex_amount_value,
  p_LOCAL_NO_OF_POS AS local_no_of_pos,
  p_LOCAL_TRANS_VOLUME AS local_trans_volume,
  p_LOCAL_AMOUNT_VALUE AS local_amount_value,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'pos_distribution' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1)
SELECT institution_id, CAST(date_trunc('month', date) AS DATE) AS month, region,
  CAST(sum(forex_no_of_pos) AS DECIMAL(30,2)) AS total_forex_no_of_pos,
  CAST(sum(forex_trans_volume) AS DECIMAL(30,2)) AS total_forex_trans_volume,
  CAST(sum(forex_amount_value) AS DECIMAL(30,2)) AS total_forex_amount_value,
  CAST(sum(local_no_of_pos) AS DECIMAL(30,2)) AS total_local_no_of_pos,
  CAST(sum(local_trans_volume) AS DECIMAL(30,2)) AS total_local_trans_volume,
  CAST(sum(local_amount_value) AS DECIMAL(30,2)) AS total_local_amount_value,
  count(*) AS row_count, 'pos_distribution' AS dataset_type
FROM silver
GROUP BY ALL
