SELECT * FROM history WHERE snapshot_date = DATE '2026-04-13'
