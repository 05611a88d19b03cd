"""DuckDB reference SQL for the maintenance queries."""

from trackwatch.plans.ingest_sql import USABLE_VECTORS
from trackwatch.plans.sectors_sql import REGISTER_SECTORS
from trackwatch.plans.shared_sql import NOW, first, hour, pairs

_CUTOFF = f"{NOW} - INTERVAL 24 HOUR"
_HISTORY = """(
    SELECT 'flight_positions' AS table_name, icao24, last_contact, callsign, velocity, last_contact AS row_time
    FROM flight_positions
    UNION ALL SELECT 'anomaly_events', icao24, last_contact, callsign, new_velocity, detected_at FROM anomaly_events)"""

SCAN_HISTORY = f"SELECT * FROM {_HISTORY} WHERE row_time >= {_CUTOFF}"

PRUNE_HISTORY = f"""
    SELECT table_name, {hour('row_time')} AS hour_start, count(*) FILTER (row_time < {_CUTOFF}) AS deleted,
           count(*) FILTER (row_time >= {_CUTOFF}) AS kept, min(row_time) FILTER (row_time >= {_CUTOFF}) AS oldest_kept
    FROM {_HISTORY} GROUP BY 1, 2
"""

PRUNE_POSITIONS = f"SELECT * FROM flight_positions WHERE last_contact >= {_CUTOFF}"

PRUNE_ANOMALIES = f"SELECT * FROM anomaly_events WHERE detected_at >= {_CUTOFF}"

RETENTION_STATS = f"""
    SELECT table_name, count(*) FILTER (row_time < {_CUTOFF}) AS expired,
           count(*) FILTER (row_time >= {_CUTOFF}) AS kept
    FROM (SELECT unnest(['flight_positions', 'anomaly_events']) AS table_name)
    LEFT JOIN {_HISTORY} USING (table_name) GROUP BY 1
"""

UPGRADE_POSITIONS = f"""
    SELECT * REPLACE (CAST(id AS BIGINT) AS id, last_contact AT TIME ZONE 'UTC' AS last_contact)
    FROM {first('legacy_positions', 'icao24, last_contact', 'id')}
"""

MIGRATE_STORE = f"""
    WITH counts(table_name, old, new) AS (VALUES
        ('flight_positions', (SELECT count(*) FROM legacy_positions), (SELECT count(*) FROM ({UPGRADE_POSITIONS}))),
        ('anomaly_events', NULL, 0),
        ('sectors', (SELECT count(*) FROM sectors), (SELECT count(*) FROM ({REGISTER_SECTORS}))))
    SELECT 1 AS run, table_name, old AS rows_before, new AS rows_after FROM counts
    UNION ALL SELECT 2, table_name, new, new FROM counts
"""


def _run_time(run: int) -> str:
    return f"({NOW} - INTERVAL {3 - run} HOUR)"


def _batch_tables(run: int) -> str:
    """Build one run's CTEs for the positions and events tables, before and after pruning."""
    in_batch = f"({run} = 1 OR poll_time > {_run_time(run - 1)}) AND ({run} = 3 OR poll_time <= {_run_time(run)})"
    incoming = first(
        f"(FROM {USABLE_VECTORS} WHERE {in_batch})",
        "icao24, last_contact",
        "poll_time, vector_id",
    )
    within_retention = f"row_time >= {_run_time(run)} - INTERVAL 24 HOUR"
    return f"""
        p{run} AS (
            FROM kept_p{run - 1} UNION ALL SELECT icao24, last_contact, velocity, heading, longitude, latitude,
            last_contact, true FROM {incoming} ANTI JOIN kept_p{run - 1} USING (icao24, last_contact)),
        e{run} AS (
            FROM kept_e{run - 1} UNION ALL SELECT icao24, last_contact, {_run_time(run)}, true
            FROM {pairs(f'p{run}')} a ANTI JOIN kept_e{run - 1} USING (icao24, last_contact)
            WHERE accel > 2 AND (is_new OR EXISTS (
                FROM p{run} b WHERE b.is_new AND b.icao24 = a.icao24 AND b.last_contact = a.prev_contact))),
        kept_p{run} AS (SELECT * REPLACE (false AS is_new) FROM p{run} WHERE {within_retention}),
        kept_e{run} AS (SELECT * REPLACE (false AS is_new) FROM e{run} WHERE {within_retention})"""


def _batch_report(run: int, table_name: str, cte_prefix: str) -> str:
    return f"""
        SELECT {_run_time(run)} AS run_time, '{table_name}' AS table_name,
               (SELECT count(*) FROM {cte_prefix}{run} WHERE is_new) AS inserted,
               (SELECT count(*) FROM {cte_prefix}{run}) - count(*) AS deleted, count(*) AS kept, min(row_time) AS oldest_kept
        FROM kept_{cte_prefix}{run}"""


_BATCH_REPORTS = [
    (run, *table)
    for run in (1, 2, 3)
    for table in (("flight_positions", "p"), ("anomaly_events", "e"))
]
RUN_HOURLY_BATCHES = f"""
    WITH kept_p0 AS (SELECT icao24, last_contact, velocity, heading, longitude, latitude, last_contact AS row_time,
                            false AS is_new FROM flight_positions),
         kept_e0 AS (SELECT icao24, last_contact, detected_at AS row_time, false AS is_new FROM anomaly_events),
         {', '.join(map(_batch_tables, (1, 2, 3)))}
    {' UNION ALL '.join(_batch_report(*report) for report in _BATCH_REPORTS)}
"""
