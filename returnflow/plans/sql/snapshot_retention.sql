-- Snapshots of each (dataset, layer) ranked newest first; all but the newest three expire.
SELECT snapshot_path, dataset, layer, created_at,
  CAST(row_number() OVER w AS INTEGER) AS rank, row_number() OVER w > 3 AS expired
FROM layer_snapshots
WINDOW w AS (PARTITION BY dataset, layer ORDER BY created_at DESC, snapshot_path DESC)
