-- Monthly card_transactions totals per institution and card_type (run-time column left out).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(DOMESTIC_LIVE_CARD AS DECIMAL(20,2)) AS p_DOMESTIC_LIVE_CARD,
    TRY_CAST(DOMESTIC_ACTIVE_CARD AS DECIMAL(20,2)) AS p_DOMESTIC_ACTIVE_CARD,
    TRY_CAST(DOMESTIC_VOLUME AS DECIMAL(20,2)) AS p_DOMESTIC_VOLUME,
    TRY_CAST(DOMESTIC_VALUE AS DECIMAL(20,2)) AS p_DOMESTIC_VALUE,
    TRY_CAST(INT_LIVE_CARD AS DECIMAL(20,2)) AS p_INT_LIVE_CARD,
    TRY_CAST(INT_ACTIVE_CARD AS DECIMAL(20,2)) AS p_INT_ACTIVE_CARD,
    TRY_CAST(INT_VOLUME AS DECIMAL(20,2)) AS p_INT_VOLUME,
    TRY_CAST(INT_VALUE AS DECIMAL(20,2)) AS p_INT_VALUE
  FROM card_returns
),
flagged AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_INT_VALUE < 0 THEN 'Negative INT_VALUE' END, CASE WHEN p_INT_VOLUME < 0 THEN 'Negative INT_VOLUME' END, CASE WHEN p_INT_ACTIVE_CARD < 0 THEN 'Negative INT_ACTIVE_CARD' END, CASE WHEN p_INT_LIVE_CARD < 0 THEN 'Negative INT_LIVE_CARD' END, CASE WHEN p_DOMESTIC_VALUE < 0 THEN 'Negative DOMESTIC_VALUE' END, CASE WHEN p_DOMESTIC_VOLUME < 0 THEN 'Negative DOMESTIC_VOLUME' END, CASE WHEN p_DOMESTIC_ACTIVE_CARD < 0 THEN 'Negative DOMESTIC_ACTIVE_CARD' END, CASE WHEN p_DOMESTIC_LIVE_CARD < 0 THEN 'Negative DOMESTIC_LIVE_CARD' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line
    ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, CARD_TYPE ASC NULLS FIRST, DOMESTIC_LIVE_CARD ASC NULLS FIRST, DOMESTIC_ACTIVE_CARD ASC NULLS FIRST, DOMESTIC_VOLUME ASC NULLS FIRST, DOMESTIC_VALUE ASC NULLS FIRST, INT_LIVE_CARD ASC NULLS FIRST, INT_ACTIVE_CARD ASC NULLS FIRST, INT_VOLUME ASC NULLS FIRST, INT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
  FROM flagged WHERE _quarantine_reason = ''
),
silver AS (SELECT INSTITUTIONCODE AS institution_id, p_date AS date, p_line AS description_no,
  array_to_string(list_transform(string_split(trim(CARD_TYPE), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS card_type,
  p_DOMESTIC_LIVE_CARD AS domestic_live_card,
  p_DOMESTIC_ACTIVE_CARD AS domestic_active_card,
  p_DOMESTIC_VOLUME AS domestic_volume,
  p_DOMESTIC_VALUE AS domestic_value,
  p_INT_LIVE_CARD AS int_live_card,
  p_INT_ACTIVE_CARD AS int_active_card,
  p_INT_VOLUME AS int_volume,
  p_INT_VALUE AS int_value,
  sha256(INSTITUTIONCODE) AS institution_id_hash, 'card_transactions' AS dataset_type,
  _source_file, _ingested_at, REMARKS
FROM ranked WHERE rn = 1)
SELECT institution_id, CAST(date_trunc('month', date) AS DATE) AS month, card_type,
  CAST(sum(domestic_live_card) AS DECIMAL(30,2)) AS total_domestic_live_card,
  CAST(sum(domestic_active_card) AS DECIMAL(30,2)) AS total_domestic_active_card,
  CAST(sum(domestic_volume) AS DECIMAL(30,2)) AS total_domestic_volume,
  CAST(sum(domestic_value) AS DECIMAL(30,2)) AS total_domestic_value,
  CAST(sum(int_live_card) AS DECIMAL(30,2)) AS total_int_live_card,
  CAST(sum(int_active_card) AS DECIMAL(30,2)) AS total_int_active_card,
  CAST(sum(int_volume) AS DECIMAL(30,2)) AS total_int_volume,
  CAST(sum(int_value) AS DECIMAL(30,2)) AS total_int_value,
  count(*) AS row_count, 'card_transactions' AS dataset_type
FROM silver
GROUP BY ALL
