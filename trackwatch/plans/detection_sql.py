"""DuckDB reference SQL for the anomaly detection queries."""

from trackwatch.plans.shared_sql import (
    EVIDENCE_COLUMNS,
    NOW,
    VALID_COORDINATES,
    DISPLAY_CALLSIGN,
    ALERT_SUMMARY,
    classify_by_sector,
    day,
    first,
    gap,
    pairs,
    assign_run_ids,
    explode_ticks,
)

_PAIR_COLUMNS = "icao24, last_contact, callsign, prev_contact, prev_velocity, new_velocity, time_gap_seconds"
ANOMALIES = f"(SELECT * FROM {pairs()} WHERE accel > 2)"

FILTER_RECENT = (
    f"SELECT * FROM flight_positions WHERE last_contact >= {NOW} - INTERVAL 85 SECOND"
)

PAIR_OBSERVATIONS = f"SELECT {_PAIR_COLUMNS}, (new_velocity - prev_velocity) / time_gap_seconds AS acceleration FROM {pairs()}"

COMPARABLE_PAIRS = f"SELECT {_PAIR_COLUMNS} FROM {pairs(f'({FILTER_RECENT})')}"

ACCELERATION_OUTLIERS = f"{PAIR_OBSERVATIONS} WHERE accel > 2"

BUILD_EVIDENCE = f"SELECT {EVIDENCE_COLUMNS} FROM {pairs()}"

DETECT_ANOMALIES = f"SELECT {EVIDENCE_COLUMNS} FROM {ANOMALIES}"

APPEND_ANOMALIES = f"""
    SELECT {EVIDENCE_COLUMNS}, {NOW} AS detected_at FROM {ANOMALIES} ANTI JOIN anomaly_events USING (icao24, last_contact)
"""

DETECTION_CYCLE = f"""
    SELECT {EVIDENCE_COLUMNS}, {NOW} AS detected_at
    FROM {pairs(f'({FILTER_RECENT})')} ANTI JOIN anomaly_events USING (icao24, last_contact) WHERE accel > 2
"""

EXPLAIN_ANOMALIES = f"SELECT *, {ALERT_SUMMARY} AS summary FROM anomaly_events"

ALERT_FEED = f"""
    SELECT icao24, last_contact, detected_at, summary,
           '[ANOMALY] ' || {DISPLAY_CALLSIGN} || ' (' || icao24 || '): ' || summary AS line
    FROM ({EXPLAIN_ANOMALIES})
"""

DETECTION_STATS = f"""
    WITH seen AS (
        SELECT icao24, last_contact, {explode_ticks('last_contact', 'prev_contact + INTERVAL 85 SECOND')} AS cycle_time
        FROM {ANOMALIES})
    SELECT cycle_time, count(*) AS candidates, count(*) FILTER (cycle_time = first_seen) AS new_events
    FROM (SELECT *, min(cycle_time) OVER (PARTITION BY icao24, last_contact) AS first_seen FROM seen) GROUP BY 1
"""

THRESHOLD_SWEEP = f"""
    WITH limits AS (
        SELECT threshold, unnest([15, 25, 50]) AS max_gap_seconds
        FROM (SELECT CAST(unnest([1, 1.5, 2, 2.5, 3, 4, 6]) AS DOUBLE) AS threshold))
    SELECT threshold, max_gap_seconds, count(icao24) AS pairs, count(*) FILTER (accel > threshold) AS anomalies,
           count(DISTINCT icao24) FILTER (accel > threshold) AS aircraft
    FROM limits LEFT JOIN {pairs(max_gap=50)} ON time_gap_seconds <= max_gap_seconds GROUP BY 1, 2
"""

REPEAT_OFFENDERS = f"""
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY anomalies DESC, icao24) AS INT) AS place,
           icao24, anomalies, pairs, anomalies / pairs AS rate
    FROM (SELECT {day('last_contact')} AS day, icao24, count(*) FILTER (accel > 2) AS anomalies, count(*) AS pairs
          FROM {pairs()} GROUP BY 1, 2)
    WHERE anomalies > 0 QUALIFY place <= 20
"""

RECONCILE_ANOMALIES = f"""
    SELECT icao24, last_contact,
           CASE WHEN e.id IS NULL THEN 'missed'
                WHEN e.prev_contact = f.prev_contact AND e.prev_velocity = f.prev_velocity
                     AND e.new_velocity = f.new_velocity THEN 'confirmed'
                WHEN f.id IS NOT NULL THEN 'changed'
                WHEN p.id IS NULL THEN 'orphaned'
                ELSE 'unsupported' END AS status,
           e.implied_accel AS stored_accel, f.accel AS fresh_accel
    FROM {ANOMALIES} f FULL JOIN anomaly_events e USING (icao24, last_contact)
    LEFT JOIN flight_positions p USING (icao24, last_contact)
"""

_LOCATED_EVENTS = """(
    SELECT e.id AS event_id, e.icao24, implied_accel, p.last_contact AS position_time, longitude, latitude
    FROM anomaly_events e LEFT JOIN flight_positions p
      ON p.icao24 = e.icao24 AND p.last_contact BETWEEN e.last_contact - INTERVAL 25 SECOND AND e.last_contact
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY p.last_contact DESC) = 1)"""
LOCATE_ANOMALIES = (
    f"SELECT * EXCLUDE (sector_name) FROM {classify_by_sector(_LOCATED_EVENTS)}"
)

_STILL_FLAGGED = f"{gap('lag(detected_at) OVER w', 'detected_at')} <= 300"
ANOMALY_EPISODES = f"""
    SELECT icao24, min(detected_at) AS flagged_from, max(detected_at) + INTERVAL 300 SECOND AS flagged_until,
           count(*) AS events, max(implied_accel) FILTER (isfinite(implied_accel)) AS peak_accel
    FROM {assign_run_ids('anomaly_events', _STILL_FLAGGED, '(PARTITION BY icao24 ORDER BY detected_at, id)')} GROUP BY icao24, run
"""

ANOMALY_SHAPES = f"""
    WITH flagged AS (
        SELECT *, CASE WHEN new_velocity > prev_velocity THEN 'faster' ELSE 'slower' END AS direction FROM {ANOMALIES})
    SELECT a.icao24, a.last_contact, a.direction,
           CASE WHEN p.direction != a.direction AND n.direction != a.direction THEN 'zigzag'
                WHEN n.direction != a.direction THEN 'spike'
                WHEN p.direction != a.direction THEN 'recovery'
                WHEN a.direction IN (p.direction, n.direction) THEN 'sustained'
                ELSE 'step' END AS shape
    FROM flagged a
    LEFT JOIN flagged p ON p.icao24 = a.icao24 AND p.last_contact = a.prev_contact
    LEFT JOIN flagged n ON n.icao24 = a.icao24 AND n.prev_contact = a.last_contact
"""

ANOMALY_CONTEXT = f"""
    SELECT e.id AS event_id, e.icao24,
           count(*) FILTER (p.last_contact < e.last_contact) AS positions_before,
           avg(velocity) FILTER (p.last_contact < e.last_contact) AS mean_before,
           count(*) FILTER (p.last_contact > e.last_contact) AS positions_after,
           avg(velocity) FILTER (p.last_contact > e.last_contact) AS mean_after
    FROM anomaly_events e LEFT JOIN (SELECT * FROM flight_positions WHERE isfinite(velocity)) p
      ON p.icao24 = e.icao24 AND abs({gap('e.last_contact', 'p.last_contact')}) <= 85
    GROUP BY 1, 2
"""

ANOMALY_CLUSTERS = f"""
    WITH RECURSIVE placed AS (
        SELECT e.id AS event_id, icao24, floor(longitude / 0.125) AS x, floor(latitude / 0.125) AS y,
               floor(epoch_us(last_contact) / 60e6) AS z
        FROM anomaly_events e JOIN flight_positions USING (icao24, last_contact) WHERE {VALID_COORDINATES}),
    links AS (
        SELECT a.event_id AS one, b.event_id AS other
        FROM placed a JOIN placed b ON b.z BETWEEN a.z - 1 AND a.z + 1 AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
    reached(event_id, origin) AS (
        SELECT event_id, event_id FROM placed
        UNION SELECT other, origin FROM reached JOIN links ON one = event_id WHERE origin < other)
    SELECT event_id, cluster_id, count(*) OVER c AS cluster_events, count(DISTINCT icao24) OVER c AS cluster_aircraft
    FROM (SELECT event_id, min(origin) AS cluster_id FROM reached GROUP BY 1) JOIN placed USING (event_id)
    WINDOW c AS (PARTITION BY cluster_id)
"""


def _poll_budget_sql(interval: int) -> str:
    poll_bucket = f"time_bucket(INTERVAL {interval} SECOND, last_contact - INTERVAL 1 MICROSECOND)"
    sampled = first("flight_positions", f"icao24, {poll_bucket}", "last_contact DESC")
    return f"""(
        WITH seen AS {sampled}, compared AS {pairs('seen', 2.5 * interval)}
        SELECT {interval} AS interval_seconds, CAST(172800 / {interval} AS BIGINT) AS credits_per_day,
               (SELECT count(*) FROM seen) AS positions, (SELECT count(*) FROM compared) AS pairs,
               (SELECT count(*) FROM compared WHERE accel > 2) AS anomalies,
               count(*) FILTER (spanned) AS caught, count(*) FILTER (NOT spanned) AS missed
        FROM (SELECT EXISTS (FROM compared c WHERE c.accel > 2 AND c.icao24 = a.icao24
                             AND c.prev_contact <= a.prev_contact AND c.last_contact >= a.last_contact) AS spanned
              FROM {ANOMALIES} a))"""


POLL_BUDGET = " UNION ALL ".join(map(_poll_budget_sql, (10, 20, 30, 45, 60)))
