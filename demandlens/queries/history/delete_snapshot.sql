SELECT * EXCLUDE (row_id) FROM paged_snapshots WHERE snapshot_date <> DATE '2026-04-08'
