"""DuckDB reference SQL for each streaming service's expected output after a full archive replay."""

from trackwatch.plans.board_sql import FLIGHT_BOARD, flights
from trackwatch.plans.detection_sql import ANOMALIES
from trackwatch.plans.ingest_sql import FIRST_USABLE_VECTORS, POLLED_POSITIONS
from trackwatch.plans.sectors_sql import LABELLED_POSITIONS, SECTOR_STEPS
from trackwatch.plans.shared_sql import (
    EVIDENCE_COLUMNS,
    OBSERVATION_COLUMNS,
    TRACK_WINDOW,
    classify_by_sector,
    first,
    gap,
    ceil_to_tick,
    explode_ticks,
)

_ON_TIME_VECTORS = f"(SELECT * FROM state_vectors WHERE icao24 != '' AND {gap('last_contact', 'poll_time')} <= 85)"


def _first_detections(snapshots: str) -> str:
    """Select the first anomalous pair per observation across snapshots of the visible rows, ordered by ``view``."""
    return f"""(
        SELECT {EVIDENCE_COLUMNS}, detected_at
        FROM (SELECT *, velocity AS new_velocity, lag(velocity) OVER w AS prev_velocity,
                     lag(last_contact) OVER w AS prev_contact,
                     {gap('prev_contact', 'last_contact')} AS time_gap_seconds,
                     abs(velocity - prev_velocity) / time_gap_seconds AS accel
              FROM {snapshots} WHERE velocity IS NOT NULL WINDOW w AS (PARTITION BY icao24, view ORDER BY last_contact))
        WHERE time_gap_seconds <= 25 AND accel > 2
        QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY view) = 1)"""


def _cycle_detections(positions: str) -> str:
    cycles = explode_ticks("poll_time", "last_contact + INTERVAL 85 SECOND")
    return _first_detections(
        f"(SELECT *, detected_at AS view FROM (SELECT *, {cycles} AS detected_at FROM {positions}))"
    )


STREAM_INGEST = f"""
    SELECT * FROM (
        SELECT {OBSERVATION_COLUMNS}, false AS is_new FROM flight_positions
        UNION ALL
        SELECT {OBSERVATION_COLUMNS}, true FROM {POLLED_POSITIONS} ANTI JOIN flight_positions USING (icao24, last_contact))
    WHERE (last_contact < (SELECT max(poll_time) FROM poll_snapshots) - INTERVAL 24 HOUR) IS NOT TRUE
"""

STREAM_DEDUPE = f"""
    SELECT icao24, last_contact, vector_id, poll_time, velocity, longitude, latitude
    FROM {first(_ON_TIME_VECTORS, 'icao24, last_contact', 'poll_time, vector_id')}
"""

STREAM_DETECT = f"""
    SELECT {EVIDENCE_COLUMNS}, {ceil_to_tick('last_contact')} AS detected_at
    FROM {ANOMALIES} ANTI JOIN anomaly_events USING (icao24, last_contact)
"""

STREAM_DETECT_LATE = f"""
    SELECT icao24, last_contact, prev_contact, prev_velocity, new_velocity, implied_accel, detected_at
    FROM {_cycle_detections(FIRST_USABLE_VECTORS)}
"""

_VIEWS_ON_ARRIVAL = """(
    SELECT seen.*, new.place AS view, new.poll_time AS detected_at
    FROM arrivals new JOIN arrivals seen
      ON seen.icao24 = new.icao24 AND seen.place <= new.place
     AND seen.last_contact >= new.poll_time - INTERVAL 85 SECOND)"""
STREAM_DETECT_STATEFUL = f"""
    WITH arrivals AS (SELECT *, row_number() OVER (ORDER BY poll_time, vector_id) AS place FROM {FIRST_USABLE_VECTORS})
    SELECT * FROM {_first_detections(_VIEWS_ON_ARRIVAL)}
"""

STREAM_BOARD = f"SELECT {OBSERVATION_COLUMNS}, sector_code, is_anomaly, implied_accel, detected_at FROM ({FLIGHT_BOARD})"

STREAM_SNAPSHOTS_TO_BOARD = f"""
    WITH stored AS {POLLED_POSITIONS}, found AS {_cycle_detections('stored')}
    SELECT {OBSERVATION_COLUMNS}, sector_code, (SELECT count(*) FROM stored s WHERE s.icao24 = b.icao24) AS positions,
           (SELECT count(*) FROM found f WHERE f.icao24 = b.icao24) AS events, is_anomaly, detected_at
    FROM {classify_by_sector(flights('stored', 'found'))} b
"""

STREAM_LOST_CONTACT = f"""
    SELECT icao24, last_contact, last_contact + INTERVAL 30 SECOND AS lost_at, callsign, longitude, latitude
    FROM flight_positions
    QUALIFY (lead(last_contact) OVER {TRACK_WINDOW} <= lost_at) IS NOT TRUE AND max(last_contact) OVER () > lost_at
"""

STREAM_SECTOR_CROSSINGS = f"""
    SELECT * EXCLUDE (seconds) FROM ({SECTOR_STEPS}) WHERE seconds <= 30 AND from_code IS DISTINCT FROM to_code
"""

STREAM_SECTOR_COUNTS = f"""
    SELECT sector_code, time_bucket(INTERVAL 1 MINUTE, last_contact) AS minute_start,
           count(DISTINCT icao24) AS aircraft, count(DISTINCT (icao24, last_contact)) AS observations
    FROM {classify_by_sector(_ON_TIME_VECTORS)} WHERE on_ground IS NOT TRUE AND sector_code IS NOT NULL GROUP BY 1, 2
"""

STREAM_SECTOR_ALERT_LOAD = f"""
    SELECT window_start, sector_code, count(*) AS events, count(DISTINCT icao24) AS aircraft
    FROM (SELECT icao24, sector_code,
                 time_bucket(INTERVAL 1 MINUTE, detected_at) - to_minutes(unnest(range(5))) AS window_start
          FROM anomaly_events JOIN {LABELLED_POSITIONS} USING (icao24, last_contact)
          WHERE abs({gap('last_contact', 'detected_at')}) <= 85 AND sector_code IS NOT NULL)
    GROUP BY 1, 2
"""
