-- Monthly money_remittance totals per institution and company (run-time column left out).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(CASE WHEN replace(trim(INFLOW_VOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(INFLOW_VOLUME), ',', '') END AS DECIMAL(20,2)) AS p_INFLOW_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(INFLOW_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(INFLOW_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_INFLOW_VALUE,
    TRY_CAST(OUTFLOW_VOLUME AS DECIMAL(20,2)) AS p_OUTFLOW_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(OUTLOW_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(OUTLOW_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_OUTLOW_VALUE
  FROM remittance_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_INFLOW_VOLUME < 0 THEN 'Negative INFLOW_VOLUME' END, CASE WHEN p_INFLOW_VALUE < 0 THEN 'Negative INFLOW_VALUE' END, CASE WHEN p_OUTFLOW_VOLUME < 0 THEN 'Negative OUTFLOW_VOLUME' END, CASE WHEN p_OUTLOW_VALUE < 0 THEN 'Negative OUTFLOW_VALUE' END, CASE WHEN p_INFLOW_VOLUME IS NULL THEN 'Non-numeric INFLOW_VOLUME' END, CASE WHEN p_INFLOW_VALUE IS NULL THEN 'Non-numeric INFLOW_VALUE' END, CASE WHEN p_OUTLOW_VALUE IS NULL THEN 'Non-numeric OUTFLOW_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, COMPANY ASC NULLS FIRST, INFLOW_VOLUME ASC NULLS FIRST, INFLOW_VALUE ASC NULLS FIRST, OUTFLOW_VOLUME ASC NULLS FIRST, OUTLOW_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(COMPANY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS company,
  p_INFLOW_VOLUME AS inflow_volume,
  p_INFLOW_VALUE AS inflow_value,
  p_OUTFLOW_VOLUME AS outflow_volume,
  p_OUTLOW_VALUE AS outflow_value,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'money_remittance' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1)
SELECT institution_id, CAST(date_trunc('month', date) AS DATE) AS month, company,
  CAST(sum(inflow_volume) AS DECIMAL(30,2)) AS total_inflow_volume,
  CAST(sum(inflow_value) AS DECIMAL(30,2)) AS total_inflow_value,
  CAST(sum(outflow_volume) AS DECIMAL(30,2)) AS total_outflow_volume,
  CAST(sum(outflow_value) AS DECIMAL(30,2)) AS total_outflow_value,
  count(*) AS row_count, 'money_remittance' AS dataset_type
FROM silver
GROUP BY ALL
