-- Rows per dataset in each layer, side by side.
WITH parsed_atm AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(NUMBEROFATM AS DECIMAL(20,2)) AS p_NUMBEROFATM,
    TRY_CAST(CASE WHEN replace(trim(TRANSACTIONVOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(TRANSACTIONVOLUME), ',', '') END AS DECIMAL(20,2)) AS p_TRANSACTIONVOLUME,
    TRY_CAST(CASE WHEN replace(trim(AMOUNT_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(AMOUNT_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_AMOUNT_VALUE
  FROM atm_returns
),
flagged_atm AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_TRANSACTIONVOLUME < 0 THEN 'Negative value in TRANSACTIONVOLUME' END, CASE WHEN p_AMOUNT_VALUE < 0 THEN 'Negative value in AMOUNT_VALUE' END, CASE WHEN p_TRANSACTIONVOLUME IS NULL THEN 'Non-numeric TRANSACTIONVOLUME' END, CASE WHEN p_AMOUNT_VALUE IS NULL THEN 'Non-numeric AMOUNT_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed_atm
),
silver_atm AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(REGION), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, REGION ASC NULLS FIRST, NUMBEROFATM ASC NULLS FIRST, TRANSACTIONVOLUME ASC NULLS FIRST, AMOUNT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_atm WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_atm AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_atm
),
parsed_pos AS (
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
flagged_pos AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_FOREX_TRANS_VOLUME < 0 THEN 'Negative FOREX_TRANS_VOLUME' END, CASE WHEN p_FOREX_AMOUNT_VALUE < 0 THEN 'Negative FOREX_AMOUNT_VALUE' END, CASE WHEN p_LOCAL_TRANS_VOLUME < 0 THEN 'Negative LOCAL_TRANS_VOLUME' END, CASE WHEN p_LOCAL_AMOUNT_VALUE < 0 THEN 'Negative LOCAL_AMOUNT_VALUE' END, CASE WHEN p_FOREX_TRANS_VOLUME IS NULL THEN 'Non-numeric FOREX_TRANS_VOLUME' END, CASE WHEN p_FOREX_AMOUNT_VALUE IS NULL THEN 'Non-numeric FOREX_AMOUNT_VALUE' END, CASE WHEN p_LOCAL_TRANS_VOLUME IS NULL THEN 'Non-numeric LOCAL_TRANS_VOLUME' END, CASE WHEN p_LOCAL_AMOUNT_VALUE IS NULL THEN 'Non-numeric LOCAL_AMOUNT_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed_pos
),
silver_pos AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(REGION), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, REGION ASC NULLS FIRST, FOREX_NO_OF_POS ASC NULLS FIRST, FOREX_TRANS_VOLUME ASC NULLS FIRST, FOREX_AMOUNT_VALUE ASC NULLS FIRST, LOCAL_NO_OF_POS ASC NULLS FIRST, LOCAL_TRANS_VOLUME ASC NULLS FIRST, LOCAL_AMOUNT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_pos WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_pos AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_pos
),
parsed_internet AS (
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
flagged_internet AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_DOMESTIC_VOLUME < 0 THEN 'Negative DOMESTIC_VOLUME' END, CASE WHEN p_DOMESTIC_VALUE < 0 THEN 'Negative DOMESTIC_VALUE' END, CASE WHEN p_INT_VOLUME < 0 THEN 'Negative INT_VOLUME' END, CASE WHEN p_INT_VALUE < 0 THEN 'Negative INT_VALUE' END, CASE WHEN p_DOMESTIC_VOLUME IS NULL THEN 'Non-numeric DOMESTIC_VOLUME' END, CASE WHEN p_DOMESTIC_VALUE IS NULL THEN 'Non-numeric DOMESTIC_VALUE' END, CASE WHEN p_INT_VOLUME IS NULL THEN 'Non-numeric INT_VOLUME' END, CASE WHEN p_INT_VALUE IS NULL THEN 'Non-numeric INT_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed_internet
),
silver_internet AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(CATEGORY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, CATEGORY ASC NULLS FIRST, DOMESTIC_CUSTOMER ASC NULLS FIRST, DOMESTIC_VOLUME ASC NULLS FIRST, DOMESTIC_VALUE ASC NULLS FIRST, INT_CUSTOMER ASC NULLS FIRST, INT_VOLUME ASC NULLS FIRST, INT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_internet WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_internet AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_internet
),
parsed_card AS (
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
flagged_card AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_INT_VALUE < 0 THEN 'Negative INT_VALUE' END, CASE WHEN p_INT_VOLUME < 0 THEN 'Negative INT_VOLUME' END, CASE WHEN p_INT_ACTIVE_CARD < 0 THEN 'Negative INT_ACTIVE_CARD' END, CASE WHEN p_INT_LIVE_CARD < 0 THEN 'Negative INT_LIVE_CARD' END, CASE WHEN p_DOMESTIC_VALUE < 0 THEN 'Negative DOMESTIC_VALUE' END, CASE WHEN p_DOMESTIC_VOLUME < 0 THEN 'Negative DOMESTIC_VOLUME' END, CASE WHEN p_DOMESTIC_ACTIVE_CARD < 0 THEN 'Negative DOMESTIC_ACTIVE_CARD' END, CASE WHEN p_DOMESTIC_LIVE_CARD < 0 THEN 'Negative DOMESTIC_LIVE_CARD' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed_card
),
silver_card AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(CARD_TYPE), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, CARD_TYPE ASC NULLS FIRST, DOMESTIC_LIVE_CARD ASC NULLS FIRST, DOMESTIC_ACTIVE_CARD ASC NULLS FIRST, DOMESTIC_VOLUME ASC NULLS FIRST, DOMESTIC_VALUE ASC NULLS FIRST, INT_LIVE_CARD ASC NULLS FIRST, INT_ACTIVE_CARD ASC NULLS FIRST, INT_VOLUME ASC NULLS FIRST, INT_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_card WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_card AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_card
),
parsed_mno AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(CASE WHEN replace(trim(ACCOUNT_BALANCE), ',', '') = '-' THEN '0' ELSE replace(trim(ACCOUNT_BALANCE), ',', '') END AS DECIMAL(20,2)) AS p_ACCOUNT_BALANCE,
    TRY_CAST(CASE WHEN replace(trim(INTEREST), ',', '') = '-' THEN '0' ELSE replace(trim(INTEREST), ',', '') END AS DECIMAL(20,2)) AS p_INTEREST
  FROM mno_returns
),
flagged_mno AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_ACCOUNT_BALANCE < 0 THEN 'Negative ACCOUNT_BALANCE' END, CASE WHEN p_INTEREST < 0 THEN 'Negative INTEREST' END, CASE WHEN p_ACCOUNT_BALANCE IS NULL THEN 'Non-numeric ACCOUNT_BALANCE' END, CASE WHEN p_INTEREST IS NULL THEN 'Non-numeric INTEREST' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END,
      CASE WHEN ACCOUNT_BALANCE IS NOT NULL AND INTEREST IS NOT NULL AND ((trim(ACCOUNT_BALANCE) = '-') <> (trim(INTEREST) = '-')) THEN 'Inconsistent dash values between ACCOUNT_BALANCE and INTEREST' END) AS _quarantine_reason
  FROM parsed_mno
),
silver_mno AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(COMPANY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, COMPANY ASC NULLS FIRST, ACCOUNT_BALANCE ASC NULLS FIRST, INTEREST ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_mno WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_mno AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_mno
),
parsed_mobile AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(NUMBER_OF_CUSTOMER AS DECIMAL(20,2)) AS p_NUMBER_OF_CUSTOMER,
    TRY_CAST(TRANS_VOLUME AS DECIMAL(20,2)) AS p_TRANS_VOLUME,
    TRY_CAST(TRANS_VALUE AS DECIMAL(20,2)) AS p_TRANS_VALUE
  FROM mobile_returns
),
flagged_mobile AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_TRANS_VOLUME < 0 THEN 'Negative TRANS_VOLUME' END, CASE WHEN p_TRANS_VALUE < 0 THEN 'Negative TRANS_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed_mobile
),
silver_mobile AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(CATEGORY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line, array_to_string(list_transform(string_split(trim(CATEGORY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, CATEGORY ASC NULLS FIRST, NUMBER_OF_CUSTOMER ASC NULLS FIRST, TRANS_VOLUME ASC NULLS FIRST, TRANS_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_mobile WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_mobile AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_mobile
),
parsed_remittance AS (
  SELECT *,
    CASE WHEN regexp_full_match(REPORTINGDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(REPORTINGDATE, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(REPORTINGDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(REPORTINGDATE, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(trim(DESCRIPTIONNO), '[+-]?[0-9]*([.][0-9]*)?') AND regexp_matches(trim(DESCRIPTIONNO), '[0-9]') THEN TRY_CAST(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?', 0) || coalesce(nullif(regexp_extract(trim(DESCRIPTIONNO), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_line,
    TRY_CAST(CASE WHEN replace(trim(INFLOW_VOLUME), ',', '') = '-' THEN '0' ELSE replace(trim(INFLOW_VOLUME), ',', '') END AS DECIMAL(20,2)) AS p_INFLOW_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(INFLOW_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(INFLOW_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_INFLOW_VALUE,
    TRY_CAST(OUTFLOW_VOLUME AS DECIMAL(20,2)) AS p_OUTFLOW_VOLUME,
    TRY_CAST(CASE WHEN replace(trim(OUTLOW_VALUE), ',', '') = '-' THEN '0' ELSE replace(trim(OUTLOW_VALUE), ',', '') END AS DECIMAL(20,2)) AS p_OUTLOW_VALUE
  FROM remittance_returns
),
flagged_remittance AS (
  SELECT *, concat_ws(' | ', CASE WHEN INSTITUTIONCODE IS NULL OR trim(INSTITUTIONCODE) = '' THEN 'Null institution_id' END,
      CASE WHEN p_date IS NULL THEN 'Invalid date' WHEN p_date > DATE '2026-01-31' THEN 'Future date' END,
      coalesce(CASE WHEN p_INFLOW_VOLUME < 0 THEN 'Negative INFLOW_VOLUME' END, CASE WHEN p_INFLOW_VALUE < 0 THEN 'Negative INFLOW_VALUE' END, CASE WHEN p_OUTFLOW_VOLUME < 0 THEN 'Negative OUTFLOW_VOLUME' END, CASE WHEN p_OUTLOW_VALUE < 0 THEN 'Negative OUTFLOW_VALUE' END, CASE WHEN p_INFLOW_VOLUME IS NULL THEN 'Non-numeric INFLOW_VOLUME' END, CASE WHEN p_INFLOW_VALUE IS NULL THEN 'Non-numeric INFLOW_VALUE' END, CASE WHEN p_OUTLOW_VALUE IS NULL THEN 'Non-numeric OUTFLOW_VALUE' END),
      CASE WHEN INSTITUTIONCODE IS NOT NULL AND NOT regexp_full_match(INSTITUTIONCODE, '[A-Za-z]{3}-[0-9]{3}') THEN 'Invalid institution_id format' END,
      CASE WHEN p_line <= 0 THEN 'Invalid DESCRIPTIONNO' END) AS _quarantine_reason
  FROM parsed_remittance
),
silver_remittance AS (
  SELECT INSTITUTIONCODE AS institution_id, p_date AS date, array_to_string(list_transform(string_split(trim(COMPANY), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY INSTITUTIONCODE, p_date, p_line ORDER BY _ingested_at DESC, _source_file DESC, INSTITUTIONCODE ASC NULLS FIRST, REPORTINGDATE ASC NULLS FIRST, DESCRIPTIONNO ASC NULLS FIRST, COMPANY ASC NULLS FIRST, INFLOW_VOLUME ASC NULLS FIRST, INFLOW_VALUE ASC NULLS FIRST, OUTFLOW_VOLUME ASC NULLS FIRST, OUTLOW_VALUE ASC NULLS FIRST, REMARKS ASC NULLS FIRST) AS rn
        FROM flagged_remittance WHERE _quarantine_reason = '') WHERE rn = 1
),
gold_remittance AS (
  SELECT DISTINCT institution_id, date_trunc('month', date) AS month, label FROM silver_remittance
),
counts AS (
  SELECT 'atm_distribution' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_atm
  UNION ALL SELECT 'atm_distribution', 'quarantine', count(*) FROM flagged_atm WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'atm_distribution', 'silver', count(*) FROM silver_atm
  UNION ALL SELECT 'atm_distribution', 'gold', count(*) FROM gold_atm
  UNION ALL SELECT 'pos_distribution' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_pos
  UNION ALL SELECT 'pos_distribution', 'quarantine', count(*) FROM flagged_pos WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'pos_distribution', 'silver', count(*) FROM silver_pos
  UNION ALL SELECT 'pos_distribution', 'gold', count(*) FROM gold_pos
  UNION ALL SELECT 'internet_banking' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_internet
  UNION ALL SELECT 'internet_banking', 'quarantine', count(*) FROM flagged_internet WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'internet_banking', 'silver', count(*) FROM silver_internet
  UNION ALL SELECT 'internet_banking', 'gold', count(*) FROM gold_internet
  UNION ALL SELECT 'card_transactions' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_card
  UNION ALL SELECT 'card_transactions', 'quarantine', count(*) FROM flagged_card WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'card_transactions', 'silver', count(*) FROM silver_card
  UNION ALL SELECT 'card_transactions', 'gold', count(*) FROM gold_card
  UNION ALL SELECT 'mno_balances' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_mno
  UNION ALL SELECT 'mno_balances', 'quarantine', count(*) FROM flagged_mno WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'mno_balances', 'silver', count(*) FROM silver_mno
  UNION ALL SELECT 'mno_balances', 'gold', count(*) FROM gold_mno
  UNION ALL SELECT 'mobile_banking' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_mobile
  UNION ALL SELECT 'mobile_banking', 'quarantine', count(*) FROM flagged_mobile WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'mobile_banking', 'silver', count(*) FROM silver_mobile
  UNION ALL SELECT 'mobile_banking', 'gold', count(*) FROM gold_mobile
  UNION ALL SELECT 'money_remittance' AS dataset_type, 'bronze' AS layer, count(*) AS n FROM flagged_remittance
  UNION ALL SELECT 'money_remittance', 'quarantine', count(*) FROM flagged_remittance WHERE _quarantine_reason <> ''
  UNION ALL SELECT 'money_remittance', 'silver', count(*) FROM silver_remittance
  UNION ALL SELECT 'money_remittance', 'gold', count(*) FROM gold_remittance
)
SELECT dataset_type,
  CAST(sum(n) FILTER (WHERE layer = 'bronze') AS BIGINT) AS bronze_rows,
  CAST(sum(n) FILTER (WHERE layer = 'quarantine') AS BIGINT) AS quarantined_rows,
  CAST(sum(n) FILTER (WHERE layer = 'silver') AS BIGINT) AS silver_rows,
  CAST(sum(n) FILTER (WHERE layer = 'gold') AS BIGINT) AS gold_rows
FROM counts GROUP BY dataset_type
