"""I/O for storage and job boards."""
