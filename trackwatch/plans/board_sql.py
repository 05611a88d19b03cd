"""DuckDB reference SQL for the flight board queries."""

from trackwatch.plans.ingest_sql import POLLED_POSITIONS
from trackwatch.plans.shared_sql import (
    EVIDENCE_COLUMNS,
    NOW,
    OBSERVATION_COLUMNS,
    VALID_COORDINATES,
    DISPLAY_CALLSIGN,
    ALERT_SUMMARY,
    classify_by_sector,
    metres,
    pairs,
    explode_ticks,
)

_ANOMALY_COLUMNS = "prev_velocity, new_velocity, delta_v, time_gap_seconds, implied_accel, threshold, detected_at"


def _latest_positions(positions: str, as_of: str) -> str:
    return f"""
        SELECT {OBSERVATION_COLUMNS} FROM {positions} WHERE last_contact >= {as_of} - INTERVAL 30 SECOND
        QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY last_contact DESC) = 1"""


def _latest_events(events: str, as_of: str) -> str:
    return f"""
        SELECT * FROM {events} WHERE detected_at >= {as_of} - INTERVAL 300 SECOND
        QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY detected_at DESC, last_contact DESC) = 1"""


def flights(
    positions: str = "flight_positions",
    events: str = "anomaly_events",
    as_of: str = NOW,
) -> str:
    """Build the subquery for the board without its sector columns."""
    return f"""(
        SELECT p.* REPLACE ({DISPLAY_CALLSIGN} AS callsign), e.icao24 IS NOT NULL AS is_anomaly, {_ANOMALY_COLUMNS}, summary
        FROM ({_latest_positions(positions, as_of)}) p
        LEFT JOIN (SELECT icao24, {_ANOMALY_COLUMNS}, {ALERT_SUMMARY} AS summary FROM ({_latest_events(events, as_of)})) e
          ON e.icao24 = p.icao24)"""


def _flights_at(as_of: str) -> str:
    positions = f"(SELECT * FROM flight_positions WHERE last_contact <= {as_of})"
    return flights(
        positions, f"(SELECT * FROM anomaly_events WHERE detected_at <= {as_of})", as_of
    )


def _format_quantity(value: str, unit: str, decimals: int = 1) -> str:
    """Build SQL to format a finite number with its unit. Exact ties are offset so they round away from zero."""
    offset = f"CASE WHEN abs({value}) % {0.5**decimals} = {0.5 ** (decimals + 1)} THEN sign({value}) / 1e2 ELSE 0 END"
    return f"CASE WHEN isfinite({value}) THEN printf('%.{decimals}f', {value} + {offset}) || '{unit}' END"


def _format_iso_timestamp(time_col: str) -> str:
    return f"replace(strftime({time_col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


_ACTIVE_TICKS = f"""(
    SELECT DISTINCT icao24, {explode_ticks('last_contact', 'last_contact + INTERVAL 30 SECOND')} AS tick
    FROM flight_positions)"""
_FLAGGED_TICKS = f"""(
    SELECT icao24, detected_at, {explode_ticks('detected_at', 'detected_at + INTERVAL 300 SECOND')} AS tick
    FROM anomaly_events)"""

LATEST_POSITIONS = _latest_positions("flight_positions", NOW)

LATEST_ANOMALIES = (
    f"SELECT * EXCLUDE (id) FROM ({_latest_events('anomaly_events', NOW)})"
)

ATTACH_ANOMALIES = f"SELECT * FROM {flights()}"

FLIGHT_BOARD = f"""
    SELECT {OBSERVATION_COLUMNS}, sector_code, sector_name, is_anomaly, {_ANOMALY_COLUMNS}, summary FROM {classify_by_sector(flights())}
"""

# Expected field values of the exported features. The raw JSON is not compared, as its serialisation can vary.
EXPORTED_FLIGHTS = f"""
    SELECT icao24, callsign, CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
           CASE WHEN isfinite(latitude) THEN latitude END AS latitude, {_format_iso_timestamp('last_contact')} AS last_contact,
           sector_name AS sector, is_anomaly, {_format_iso_timestamp('detected_at')} AS detected_at, summary
    FROM ({FLIGHT_BOARD})
"""

FLIGHT_REPORT = f"""
    SELECT icao24, callsign, coalesce({_format_quantity('velocity', ' m/s')}, 'N/A') AS speed,
           coalesce({_format_quantity('heading', '°')}, 'N/A') AS heading,
           coalesce(nullif(sector_name, '') || ' (' || sector_code || ')', 'En route') AS sector,
           CASE WHEN is_anomaly THEN coalesce({_format_quantity('prev_velocity', ' m/s')}, 'N/A') END AS speed_before,
           CASE WHEN is_anomaly THEN coalesce({_format_quantity('new_velocity', ' m/s')}, 'N/A') END AS speed_after,
           CASE WHEN is_anomaly
                THEN coalesce({_format_quantity('delta_v', ' m/s in ')} || {_format_quantity('time_gap_seconds', 's', 0)}, 'N/A')
                END AS speed_change,
           CASE WHEN is_anomaly THEN coalesce({_format_quantity('implied_accel', ' m/s²')}, 'N/A') END AS acceleration,
           CASE WHEN is_anomaly THEN coalesce({_format_quantity('threshold', ' m/s²')}, 'N/A') END AS threshold
    FROM ({FLIGHT_BOARD})
"""

NEWEST_ANOMALY = f"""
    SELECT icao24, callsign, detected_at, summary FROM {flights()}
    WHERE is_anomaly ORDER BY detected_at DESC, icao24 DESC LIMIT 1
"""

UNANNOUNCED_ANOMALY = f"SELECT * FROM ({NEWEST_ANOMALY}) ANTI JOIN shown_alerts USING (icao24, detected_at)"

BOARD_SUMMARY = f"""
    SELECT active, flagged, icao24 AS newest_icao24, detected_at AS newest_detected_at,
           callsign || ' — ' || summary AS newest_text
    FROM (SELECT count(*) AS active, count(*) FILTER (is_anomaly) AS flagged FROM {flights()})
    LEFT JOIN ({NEWEST_ANOMALY}) ON flagged > 0
"""

BOARD_CHANGES = f"""
    SELECT icao24,
           CASE WHEN old.icao24 IS NULL THEN 'entered' WHEN new.icao24 IS NULL THEN 'departed' ELSE 'retained' END
               AS change,
           old.is_anomaly AS was_flagged, new.is_anomaly AS is_flagged
    FROM {_flights_at(f'({NOW} - INTERVAL 10 SECOND)')} old FULL JOIN {_flights_at(NOW)} new USING (icao24)
"""

BOARD_TIMELINE = f"""
    WITH now AS (SELECT *, true AS present FROM {_ACTIVE_TICKS}),
    earlier AS (SELECT icao24, tick + INTERVAL 10 SECOND AS tick, true AS was_present FROM now),
    flags AS (SELECT DISTINCT icao24, tick, true AS has_flag FROM {_FLAGGED_TICKS})
    SELECT tick AS refresh_time, count(present) AS active, count(*) FILTER (present AND has_flag) AS flagged,
           count(*) FILTER (was_present IS NULL) AS entered, count(*) FILTER (present IS NULL) AS departed
    FROM now FULL JOIN earlier USING (icao24, tick) LEFT JOIN flags USING (icao24, tick) GROUP BY 1
"""

ANNOUNCE_ANOMALIES = f"""
    WITH picks AS (
        SELECT * FROM {_FLAGGED_TICKS} JOIN {_ACTIVE_TICKS} USING (icao24, tick)
        QUALIFY row_number() OVER (PARTITION BY tick ORDER BY detected_at DESC, icao24 DESC) = 1)
    SELECT min(tick) AS announced_at, icao24, detected_at
    FROM picks ANTI JOIN shown_alerts USING (icao24, detected_at) GROUP BY icao24, detected_at
"""

NEAREST_AIRCRAFT = f"""
    WITH placed AS MATERIALIZED (SELECT * FROM ({LATEST_POSITIONS}) WHERE {VALID_COORDINATES}),
    closest AS (
        SELECT a.icao24, b.icao24 AS neighbour, CAST(round({metres('a.', 'b.')}) AS BIGINT) AS distance_m
        FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
        WHERE a.icao24 != b.icao24 AND distance_m <= 10000
        QUALIFY row_number() OVER (PARTITION BY a.icao24 ORDER BY distance_m, neighbour) = 1)
    SELECT icao24, is_anomaly, neighbour, distance_m FROM {flights()} LEFT JOIN closest USING (icao24)
"""

SNAPSHOTS_TO_BOARD = f"""
    WITH stored AS {POLLED_POSITIONS},
    found AS (
        SELECT {EVIDENCE_COLUMNS}, greatest(poll_time, prev_poll_time) AS detected_at
        FROM {pairs('stored')}
        JOIN (SELECT icao24, last_contact AS prev_contact, poll_time AS prev_poll_time FROM stored)
          USING (icao24, prev_contact)
        WHERE accel > 2)
    SELECT {OBSERVATION_COLUMNS}, sector_code, (SELECT count(*) FROM found f WHERE f.icao24 = b.icao24) AS events,
           is_anomaly, implied_accel, detected_at
    FROM {classify_by_sector(flights('stored', 'found'))} b
"""
