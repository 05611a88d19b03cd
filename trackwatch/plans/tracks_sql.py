"""DuckDB reference SQL for the track queries."""

from trackwatch.plans.shared_sql import (
    VALID_COORDINATES,
    TRACK_WINDOW,
    gap,
    metres,
    ceil_to_tick,
    assign_run_ids,
    steps,
    explode_ticks,
    within,
)

_STEPS = steps("flight_positions", VALID_COORDINATES)
_TOP_SPEED = "max(velocity) FILTER (isfinite(velocity))"
_READINGS = f"""(
    SELECT id, icao24, last_contact, velocity, row_number() OVER {TRACK_WINDOW} AS n
    FROM flight_positions WHERE isfinite(velocity))"""

FLIGHT_LEGS = f"""
    SELECT icao24, min(last_contact) AS started_at, max(last_contact) AS ended_at, count(*) AS positions,
           arg_max(callsign, last_contact) AS callsign,
           coalesce(sum({metres('prev_', '')}) FILTER (starts = 0), 0) AS distance_m, {_TOP_SPEED} AS max_velocity
    FROM {assign_run_ids(_STEPS, within(30))} GROUP BY icao24, run
"""

# Compare the contents of the exported features, since equivalent JSON can be serialized in many ways.
EXPORTED_TRACKS = f"""
    WITH legs AS (
        SELECT icao24, list(last_contact ORDER BY last_contact) AS times,
               list([longitude, latitude] ORDER BY last_contact) AS places
        FROM {assign_run_ids(_STEPS, within(30))} GROUP BY icao24, run)
    SELECT icao24, times[i] AS started_at, times[least(i + 999, len(times))] AS ended_at,
           len(times[i:i + 999]) AS points, places[i:i + 999] AS coordinates
    FROM (SELECT *, unnest(range(1, len(times), 999)) AS i FROM legs)
"""

RESAMPLE_TRACKS = f"""
    SELECT icao24, last_contact AS tick, longitude, latitude,
           CASE WHEN isfinite(velocity) THEN velocity END AS velocity, false AS interpolated
    FROM flight_positions WHERE {VALID_COORDINATES} AND last_contact = {ceil_to_tick('last_contact')}
    UNION ALL
    SELECT icao24, tick, prev_longitude + (longitude - prev_longitude) * share,
           prev_latitude + (latitude - prev_latitude) * share,
           CASE WHEN isfinite(velocity) AND isfinite(prev_velocity)
                THEN prev_velocity + (velocity - prev_velocity) * share END,
           true
    FROM (SELECT *, {gap('prev_contact', 'tick')} / time_gap_seconds AS share
          FROM (SELECT *, {explode_ticks('prev_contact', 'last_contact')} AS tick FROM {_STEPS} WHERE time_gap_seconds <= 25))
    WHERE tick > prev_contact AND tick < last_contact
"""

POSITION_JUMPS = f"""
    SELECT icao24, last_contact, prev_contact, {metres('prev_', '')} AS distance_m,
           greatest(velocity, prev_velocity) * time_gap_seconds AS reachable_m
    FROM {steps('flight_positions', f'{VALID_COORDINATES} AND isfinite(velocity)')}
    WHERE time_gap_seconds <= 25 AND distance_m - reachable_m > 1000
"""

SHARP_TURNS = f"""
    SELECT icao24, last_contact, prev_contact, round(180 - abs(180 - abs(heading - prev_heading)), 6) AS turn_degrees,
           turn_degrees / time_gap_seconds AS turn_rate,
           CASE WHEN isfinite(velocity) AND isfinite(prev_velocity)
                THEN abs(velocity - prev_velocity) / time_gap_seconds > 2 END AS speed_anomaly
    FROM {steps('flight_positions', 'heading BETWEEN 0 AND 360')} WHERE time_gap_seconds <= 25 AND turn_rate > 3
"""

FROZEN_POSITIONS = f"""
    SELECT icao24, min(last_contact) AS started_at, max(last_contact) AS ended_at, count(*) AS positions,
           longitude, latitude, {_TOP_SPEED} AS max_velocity
    FROM {assign_run_ids(_STEPS, 'longitude = prev_longitude AND latitude = prev_latitude AND time_gap_seconds <= 25')}
    GROUP BY icao24, run, longitude, latitude HAVING {gap('started_at', 'ended_at')} > 25 AND max_velocity > 30
"""

COVERAGE_GAPS = f"""
    SELECT CAST(floor(prev_longitude / 0.25) AS INT) AS cell_x, CAST(floor(prev_latitude / 0.25) AS INT) AS cell_y,
           count(*) AS steps, count(*) FILTER (time_gap_seconds > 25) AS blind_steps,
           coalesce(sum(time_gap_seconds) FILTER (time_gap_seconds > 25), 0) AS blind_seconds,
           count(DISTINCT icao24) FILTER (time_gap_seconds > 25) AS blind_aircraft
    FROM {_STEPS} WHERE time_gap_seconds <= 300 GROUP BY 1, 2
"""

_NAMED = "(SELECT * FROM flight_positions WHERE callsign != '')"
CALLSIGN_HISTORY = f"""
    SELECT icao24, min(last_contact) AS valid_from,
           lead(min(last_contact)) OVER (PARTITION BY icao24 ORDER BY run) AS valid_to, callsign, count(*) AS positions
    FROM {assign_run_ids(_NAMED, 'callsign = lag(callsign) OVER w')} GROUP BY icao24, run, callsign
"""

CALLSIGN_CONFLICTS = f"""
    SELECT callsign, a.icao24 AS icao24_a, b.icao24 AS icao24_b, min(least(a.last_contact, b.last_contact)) AS first_at,
           max(greatest(a.last_contact, b.last_contact)) AS last_at
    FROM {_NAMED} a JOIN {_NAMED} b USING (callsign)
    WHERE a.icao24 < b.icao24 AND abs({gap('a.last_contact', 'b.last_contact')}) <= 30 GROUP BY 1, 2, 3
"""

_SINCE_KEPT = gap("kept_contact", "r.last_contact")
DESPIKE_TRACKS = f"""
    WITH RECURSIVE readings AS MATERIALIZED {_READINGS},
    walk AS (
        SELECT *, false AS dropped, last_contact AS kept_contact, velocity AS kept_velocity FROM readings WHERE n = 1
        UNION ALL
        SELECT r.*, {_SINCE_KEPT} <= 25 AND abs(r.velocity - kept_velocity) / {_SINCE_KEPT} > 2 AS clashes,
               CASE WHEN clashes THEN kept_contact ELSE r.last_contact END,
               CASE WHEN clashes THEN kept_velocity ELSE r.velocity END
        FROM walk w JOIN readings r ON r.icao24 = w.icao24 AND r.n = w.n + 1)
    SELECT id, icao24, last_contact, velocity, kept_contact, kept_velocity FROM walk WHERE dropped
"""

_SINCE_PREVIOUS = gap("w.last_contact", "r.last_contact")
SMOOTH_SPEEDS = f"""
    WITH RECURSIVE readings AS MATERIALIZED {_READINGS},
    walk AS (
        SELECT *, velocity AS smoothed FROM readings WHERE n = 1
        UNION ALL
        SELECT r.*, CASE WHEN {_SINCE_PREVIOUS} > 25 THEN r.velocity
                    ELSE exp(-{_SINCE_PREVIOUS} / 10) * smoothed + (1 - exp(-{_SINCE_PREVIOUS} / 10)) * r.velocity END
        FROM walk w JOIN readings r ON r.icao24 = w.icao24 AND r.n = w.n + 1)
    SELECT icao24, last_contact, velocity, smoothed FROM walk
"""
