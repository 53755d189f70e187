"""Jobs that combine operators with storage. Every job is safe to rerun after an interruption."""
