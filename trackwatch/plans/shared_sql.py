"""Shared SQL fragments for the DuckDB reference queries that the tests compare Spark results against.

The reference queries favour simplicity over performance: they use windows over each aircraft's full history,
range joins, and every edge of every sector. They share no logic with the Spark code and are meant for small data.
"""

NOW = "TIMESTAMPTZ '2026-03-11 12:20:00+00'"
OBSERVATION_COLUMNS = (
    "icao24, callsign, velocity, heading, last_contact, longitude, latitude"
)
VALID_COORDINATES = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
IN_BOUNDING_BOX = "longitude BETWEEN -78 AND -70 AND latitude BETWEEN 38 AND 43"
TRACK_WINDOW = "(PARTITION BY icao24 ORDER BY last_contact)"

_WHITESPACE_PATTERN = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"


def trim_to_null(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def gap(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def hour(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 1 HOUR, {timestamp})"


def day(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def ceil_to_tick(timestamp: str) -> str:
    """Round ``timestamp`` up to a multiple of ten seconds."""
    return (
        f"time_bucket(INTERVAL 10 SECOND, {timestamp} + INTERVAL 9999999 MICROSECOND)"
    )


def explode_ticks(start: str, end: str) -> str:
    """Generate one row for each multiple of ten seconds from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({ceil_to_tick(start)}, {end}, INTERVAL 10 SECOND))"


def round_to_hundredths(number: str) -> str:
    return f"CAST(printf('%.2f', {number}) AS DOUBLE)"


def metres(from_prefix: str, to_prefix: str) -> str:
    """Compute the haversine distance in metres between the coordinate columns with the given prefixes."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({to_prefix}latitude - {from_prefix}latitude) / 2), 2)
        + cos(radians({from_prefix}latitude)) * cos(radians({to_prefix}latitude))
          * pow(sin(radians({to_prefix}longitude - {from_prefix}longitude) / 2), 2)))))"""


def steps(relation: str, condition: str) -> str:
    """Filter rows by ``condition`` and add lagged values from each aircraft's previous matching row."""
    return f"""(
        SELECT *, lag(last_contact) OVER w AS prev_contact, {gap('prev_contact', 'last_contact')} AS time_gap_seconds,
               lag(velocity) OVER w AS prev_velocity, lag(heading) OVER w AS prev_heading,
               lag(longitude) OVER w AS prev_longitude, lag(latitude) OVER w AS prev_latitude
        FROM {relation} WHERE {condition} WINDOW w AS {TRACK_WINDOW})"""


def pairs(relation: str = "flight_positions", max_gap: float = 25) -> str:
    return f"""(
        SELECT *, velocity AS new_velocity, abs(velocity - prev_velocity) / time_gap_seconds AS accel
        FROM {steps(relation, 'isfinite(velocity)')} WHERE time_gap_seconds <= {max_gap})"""


def assign_run_ids(
    relation: str, same_run_condition: str, window: str = TRACK_WINDOW
) -> str:
    """Add a ``run`` ID that increments wherever ``same_run_condition``, evaluated over window ``w``, is not true."""
    return f"""(
        SELECT *, sum(starts) OVER {window} AS run
        FROM (SELECT *, CAST(({same_run_condition}) IS NOT TRUE AS INT) AS starts FROM {relation} WINDOW w AS {window}))"""


def within(seconds: int) -> str:
    """Check whether the previous row in window ``w`` is at most ``seconds`` older than the current row."""
    return f"{gap('lag(last_contact) OVER w', 'last_contact')} <= {seconds}"


def polygon_edges(sectors: str = "sectors") -> str:
    return f"""(
        SELECT id, code, name, number, ring[i].x AS x0, ring[i].y AS y0, ring[i + 1].x AS x1, ring[i + 1].y AS y1
        FROM (SELECT *, unnest(range(1, len(ring))) AS i
              FROM (SELECT id, code, name, unnest(rings) AS ring, generate_subscripts(rings, 1) AS number
                    FROM {sectors})))"""


def find_containing_sectors(relation: str, sectors: str = "sectors") -> str:
    """Select one row for each distinct point in ``relation`` and each sector that contains it."""
    return f"""(
        WITH sides AS (
            SELECT *, (x1 - x0) * (latitude - y0) - (longitude - x0) * (y1 - y0) AS side
            FROM (SELECT DISTINCT longitude, latitude FROM {relation} WHERE isfinite(longitude))
            JOIN {polygon_edges(sectors)} ON latitude >= least(y0, y1) AND latitude <= greatest(y0, y1)),
        per_ring AS (
            SELECT longitude, latitude, id, code, name, number,
                   count(*) FILTER ((y0 > latitude) != (y1 > latitude) AND (side > 0) = (y1 > y0)) % 2 = 1 AS inside,
                   bool_or(side = 0 AND longitude BETWEEN least(x0, x1) AND greatest(x0, x1)) AS on_edge
            FROM sides GROUP BY ALL)
        SELECT longitude, latitude, id AS sector_id, code AS sector_code, name AS sector_name
        FROM per_ring GROUP BY ALL
        HAVING bool_or(inside AND number = 1) AND NOT bool_or(on_edge OR (inside AND number > 1)))"""


def classify_by_sector(relation: str, sectors: str = "sectors") -> str:
    """Add the code and name of the containing sector to each row."""
    return f"""(
        WITH placed AS (SELECT * FROM {relation})
        SELECT * FROM placed LEFT JOIN (
            SELECT longitude, latitude, arg_min(sector_code, sector_id) AS sector_code,
                   arg_min(sector_name, sector_id) AS sector_name
            FROM {find_containing_sectors('placed', sectors)} GROUP BY ALL) USING (longitude, latitude))"""


def first(relation: str, partition_by: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"


EVIDENCE_COLUMNS = f"""
    icao24, callsign, prev_velocity, new_velocity, {round_to_hundredths('abs(new_velocity - prev_velocity)')} AS delta_v,
    time_gap_seconds, {round_to_hundredths('accel')} AS implied_accel, CAST(2 AS DOUBLE) AS threshold, prev_contact, last_contact
"""
ALERT_SUMMARY = """
    printf('Implied acceleration %.1f m/s² over %.0fs exceeds the %.1f m/s² threshold',
           implied_accel, time_gap_seconds, threshold)
"""
DISPLAY_CALLSIGN = "coalesce(nullif(callsign, ''), 'UNKNOWN')"
