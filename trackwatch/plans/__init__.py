"""Predefined queries. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Queries that modify tables use a working copy in the shared directory and never write to the archive.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for independent validation.
"""

from datetime import datetime, timezone

# Default reference time for queries, and default start of the holdout period for model evaluation.
# Callers can override both.
AS_OF = datetime(2026, 3, 11, 12, 20, tzinfo=timezone.utc)
HELD_OUT_FROM = datetime(2026, 3, 11, 9, tzinfo=timezone.utc)
