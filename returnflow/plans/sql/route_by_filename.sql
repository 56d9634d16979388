-- Every submitted file, its declared dataset and the dataset its name routes to.
WITH files AS (
  SELECT DISTINCT _source_file AS file_name, _dataset_type AS declared FROM (
  SELECT _source_file, _dataset_type FROM atm_returns
  UNION ALL SELECT _source_file, _dataset_type FROM pos_returns
  UNION ALL SELECT _source_file, _dataset_type FROM internet_returns
  UNION ALL SELECT _source_file, _dataset_type FROM card_returns
  UNION ALL SELECT _source_file, _dataset_type FROM mno_returns
  UNION ALL SELECT _source_file, _dataset_type FROM mobile_returns
  UNION ALL SELECT _source_file, _dataset_type FROM remittance_returns
  )
),
routed AS (
  SELECT file_name, declared,
    CASE WHEN contains(lower(file_name), 'atm') THEN 'atm_distribution'
         WHEN contains(lower(file_name), 'pos') OR contains(lower(file_name), 'merchant') THEN 'pos_distribution'
         WHEN contains(lower(file_name), 'internet') THEN 'internet_banking'
         WHEN contains(lower(file_name), 'card') THEN 'card_transactions'
         WHEN contains(lower(file_name), 'mno') OR contains(lower(file_name), 'trust') THEN 'mno_balances'
         WHEN contains(lower(file_name), 'mobile') THEN 'mobile_banking'
         WHEN contains(lower(file_name), 'remit') OR contains(lower(file_name), 'money') THEN 'money_remittance'
    END AS routed
  FROM files
)
SELECT file_name, declared, routed, routed IS NULL OR routed <> declared AS misrouted FROM routed
