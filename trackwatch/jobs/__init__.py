"""Jobs that modify stored tables. Each is idempotent and safe to retry after a failure."""
