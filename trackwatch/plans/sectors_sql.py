"""DuckDB reference SQL for the sector queries."""

from trackwatch.plans.ingest_sql import APPEND_POSITIONS
from trackwatch.plans.shared_sql import (
    OBSERVATION_COLUMNS,
    VALID_COORDINATES,
    TRACK_WINDOW,
    classify_by_sector,
    find_containing_sectors,
    polygon_edges,
    first,
    gap,
    hour,
    pairs,
    assign_run_ids,
    explode_ticks,
    within,
)

_SPACE = r"[ \t\n\v\f\r]"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_POINT = f"{_SPACE}*{_NUMBER}{_SPACE}+{_NUMBER}{_SPACE}*"
_RING = rf"{_SPACE}*\({_POINT}(?:,{_POINT})*\){_SPACE}*"
_POLYGON = rf"(?i){_SPACE}*POLYGON{_SPACE}*\({_RING}(?:,{_RING})*\){_SPACE}*"

LABELLED_POSITIONS = classify_by_sector("flight_positions")
_GROUPING_LEVEL = (
    "['sector_hour', 'sector', NULL, 'total'][grouping(sector_code, hour_start) + 1]"
)

LOAD_SECTORS = rf"""
    WITH parsed AS (
        SELECT *, CASE WHEN regexp_full_match(wkt, '{_POLYGON}') THEN
            list_transform(regexp_extract_all(wkt, '\(([^()]*)\)', 1), lambda ring:
                list_transform(string_split(ring, ','), lambda point: struct_pack(
                    x := TRY_CAST(regexp_extract_all(point, '{_NUMBER}')[1] AS DOUBLE),
                    y := TRY_CAST(regexp_extract_all(point, '{_NUMBER}')[2] AS DOUBLE)))) END AS shape
        FROM sector_drafts)
    SELECT draft_id, code, name,
           CASE WHEN code IS NULL OR length(code) > 10 THEN 'bad_code'
                WHEN name IS NULL OR length(name) > 80 THEN 'bad_name'
                WHEN shape IS NULL
                     OR len(list_filter(flatten(shape), lambda p: (isfinite(p.x) AND isfinite(p.y)) IS NOT TRUE)) > 0
                     THEN 'bad_wkt'
                WHEN len(list_filter(shape, lambda ring: len(ring) < 4)) > 0 THEN 'short_ring'
                WHEN len(list_filter(shape, lambda ring: ring[1] != ring[-1])) > 0 THEN 'open_ring' END AS reason,
           CASE WHEN reason IS NULL THEN shape END AS rings
    FROM parsed
"""

_ALL_SECTORS = f"""(
    SELECT id, code, name, rings, NULL AS draft_id FROM sectors
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM sectors) + row_number() OVER (ORDER BY draft_id),
           code, name, rings, draft_id
    FROM {first(f'({LOAD_SECTORS}) WHERE reason IS NULL', 'code', 'draft_id')} ANTI JOIN sectors USING (code))"""

REGISTER_SECTORS = f"""
    SELECT code, id, name, row_number() OVER (ORDER BY id) AS priority, CAST(len(flatten(rings)) AS INT) AS points,
           draft_id
    FROM {_ALL_SECTORS}
"""

SECTOR_EXTENTS = """
    SELECT code, list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north,
           (west + east) / 2 AS label_longitude, (south + north) / 2 AS label_latitude
    FROM (SELECT code, list_transform(rings[1], lambda p: p.x) AS xs, list_transform(rings[1], lambda p: p.y) AS ys
          FROM sectors)
"""

# Compare the contents of the exported features, since equivalent JSON can be serialized in many ways.
EXPORTED_SECTORS = """
    SELECT code, row_number() OVER (ORDER BY code) AS place, name, len(s.rings) AS rings,
           len(flatten(s.rings)) AS points
    FROM sectors s
"""

CLASSIFY_SECTORS = f"SELECT id, icao24, last_contact, sector_code, sector_name FROM {LABELLED_POSITIONS}"

_SECTOR_MEMBERSHIPS = f"flight_positions JOIN {find_containing_sectors('flight_positions')} USING (longitude, latitude)"
POSITIONS_IN_SECTOR = f"SELECT sector_code, id, icao24, last_contact, longitude, latitude FROM {_SECTOR_MEMBERSHIPS}"

NEAREST_SECTOR = f"""
    WITH outside AS (SELECT * FROM {LABELLED_POSITIONS} WHERE sector_code IS NULL AND {VALID_COORDINATES}),
    distances AS (
        SELECT o.id, e.id AS sector_id, code, x1 - x0 AS dx, y1 - y0 AS dy,
               CASE WHEN dx = 0 AND dy = 0 THEN 0
                    ELSE least(1, greatest(0, ((longitude - x0) * dx + (latitude - y0) * dy) / (dx * dx + dy * dy)))
                    END AS along,
               round(sqrt(pow(longitude - (x0 + along * dx), 2) + pow(latitude - (y0 + along * dy), 2)), 6) AS distance
        FROM outside o JOIN {polygon_edges()} e
          ON latitude >= least(y0, y1) - 0.3 AND latitude <= greatest(y0, y1) + 0.3
         AND longitude >= least(x0, x1) - 0.3 AND longitude <= greatest(x0, x1) + 0.3)
    SELECT id, icao24, code AS sector_code, distance AS distance_degrees
    FROM outside LEFT JOIN {first('distances WHERE distance <= 0.25', 'id', 'distance, sector_id')} USING (id)
"""

RECLASSIFY_POSITIONS = f"""
    SELECT id, icao24, last_contact, sector_code FROM {classify_by_sector('flight_positions', _ALL_SECTORS)}
    EXCEPT SELECT id, icao24, last_contact, sector_code FROM {LABELLED_POSITIONS}
"""

_POSITIONS_WITH_BACKLOG = f"""(
    SELECT {OBSERVATION_COLUMNS}, false AS is_new FROM flight_positions
    UNION ALL SELECT {OBSERVATION_COLUMNS}, true FROM ({APPEND_POSITIONS}))"""
REFRESH_SECTOR_HOURS = f"""
    SELECT sector_code, {hour('last_contact')} AS hour_start, count(*) AS positions, count(*) FILTER (is_new) AS added,
           count(DISTINCT icao24) AS aircraft,
           CASE WHEN added = positions THEN 'inserted' WHEN added > 0 THEN 'updated' ELSE 'unchanged' END AS action
    FROM {classify_by_sector(_POSITIONS_WITH_BACKLOG)} WHERE sector_code IS NOT NULL GROUP BY 1, 2
"""

SECTOR_VISITS = f"""
    SELECT icao24, min(last_contact) AS entered_at, sector_code, max(last_contact) AS left_at,
           {gap('entered_at', 'left_at')} AS dwell_seconds, count(*) AS positions
    FROM {assign_run_ids(LABELLED_POSITIONS, f'sector_code = lag(sector_code) OVER w AND {within(30)}')}
    WHERE sector_code IS NOT NULL GROUP BY icao24, run, sector_code
"""

SECTOR_STEPS = f"""
    SELECT icao24, last_contact, lag(last_contact) OVER {TRACK_WINDOW} AS prev_contact,
           lag(sector_code) OVER {TRACK_WINDOW} AS from_code, sector_code AS to_code,
           {gap('prev_contact', 'last_contact')} AS seconds
    FROM {LABELLED_POSITIONS}
"""
SECTOR_FLOWS = f"""
    SELECT from_code, to_code, count(*) AS moves, count(DISTINCT icao24) AS aircraft, median(seconds) AS median_seconds,
           count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS share
    FROM ({SECTOR_STEPS} WHERE sector_code IS NOT NULL) WHERE from_code != to_code AND seconds <= 1800 GROUP BY 1, 2
"""

SECTOR_OCCUPANCY = f"""
    WITH seen AS (
        SELECT *, {explode_ticks('last_contact', 'last_contact + INTERVAL 30 SECOND')} AS tick FROM {LABELLED_POSITIONS}),
    counts AS (
        SELECT sector_code, tick, count(*) AS aircraft FROM {first('seen', 'icao24, tick', 'last_contact DESC')}
        WHERE sector_code IS NOT NULL GROUP BY 1, 2)
    SELECT sector_code, {hour('tick')} AS hour_start, max(aircraft) AS peak_aircraft,
           first(tick ORDER BY aircraft DESC, tick) AS peak_at, sum(aircraft) / 360 AS mean_aircraft
    FROM counts GROUP BY 1, 2
"""

SECTOR_ANOMALY_RATES = f"""
    SELECT {_GROUPING_LEVEL} AS level, sector_code, hour_start, count(*) AS pairs, count(*) FILTER (accel > 2) AS anomalies,
           count(DISTINCT icao24) FILTER (accel > 2) AS flagged_aircraft, anomalies / pairs AS rate
    FROM (SELECT *, {hour('last_contact')} AS hour_start FROM {classify_by_sector(pairs())})
    GROUP BY ROLLUP (sector_code, hour_start) HAVING count(*) > 0
"""

SECTOR_OVERLAPS = f"""
    WITH claims AS (
        SELECT icao24, sector_code AS loser_code, arg_min(sector_code, sector_id) OVER (PARTITION BY id) AS winner_code,
               count(*) OVER (PARTITION BY sector_code) AS contained
        FROM {_SECTOR_MEMBERSHIPS})
    SELECT winner_code, loser_code, count(*) AS positions, count(DISTINCT icao24) AS aircraft,
           count(*) / contained AS lost_share
    FROM claims WHERE winner_code != loser_code GROUP BY winner_code, loser_code, contained
"""

TRAFFIC_DENSITY_GRID = f"""
    SELECT cell_size, CAST(floor(longitude / cell_size) AS INT) AS cell_x,
           CAST(floor(latitude / cell_size) AS INT) AS cell_y, count(*) AS positions,
           count(DISTINCT icao24) AS aircraft, count(e.id) AS events,
           avg(velocity) FILTER (isfinite(velocity)) AS mean_velocity
    FROM (SELECT *, CAST(unnest([1, 0.25, 0.0625]) AS DOUBLE) AS cell_size FROM flight_positions WHERE {VALID_COORDINATES})
    LEFT JOIN anomaly_events e USING (icao24, last_contact) GROUP BY 1, 2, 3
"""

# Exact values used to check the accuracy of the approximate aggregations.
EXACT_AIRCRAFT_COUNTS = f"""
    SELECT {_GROUPING_LEVEL} AS level, sector_code, hour_start, count(*) AS positions, count(DISTINCT icao24) AS aircraft
    FROM (SELECT *, {hour('last_contact')} AS hour_start FROM {LABELLED_POSITIONS})
    GROUP BY ROLLUP (sector_code, hour_start) HAVING count(*) > 0
"""
SECTOR_ACCELERATIONS = (
    f"SELECT sector_code, time_gap_seconds, accel FROM {classify_by_sector(pairs())}"
)
