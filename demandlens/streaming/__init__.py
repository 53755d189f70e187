"""Restartable streams without watermarks: late rows go to their own date partition, and batch replay is idempotent."""
