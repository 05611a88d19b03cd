"""DuckDB reference SQL for the poll and state vector queries."""

from trackwatch.plans.shared_sql import (
    IN_BOUNDING_BOX,
    OBSERVATION_COLUMNS,
    day,
    first,
    gap,
    hour,
    assign_run_ids,
    trim_to_null,
)

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _text(index: int) -> str:
    return f"CASE WHEN kinds[{index + 1}] = 'VARCHAR' THEN texts[{index + 1}] END"


def _parse_boolean(index: int) -> str:
    return (
        f"CASE WHEN kinds[{index + 1}] = 'BOOLEAN' THEN texts[{index + 1}] = 'true' END"
    )


def _parse_number(index: int) -> str:
    return f"CASE WHEN kinds[{index + 1}] IN {_NUMERIC_TYPES} THEN TRY_CAST(texts[{index + 1}] AS DOUBLE) END"


def _parse_timestamp(index: int) -> str:
    return f"""CASE WHEN {_parse_number(index)} >= 0 AND {_parse_number(index)} < 253402300800
        THEN make_timestamptz(CAST(TRY_CAST(texts[{index + 1}] AS DECIMAL(30, 6)) * 1000000 AS BIGINT)) END"""


def _is_integer(value: str) -> str:
    return f"(json_type({value}) IN {_NUMERIC_TYPES} AND TRY_CAST({value} AS DOUBLE) = TRY_CAST({value} AS INT)) IS TRUE"


POLLS = """(
    SELECT poll_id, feed_id, poll_time, http_status, coalesce(json_type(document) = 'OBJECT', false) AS good,
           CASE WHEN good AND json_type(document, '$.states') = 'ARRAY'
                THEN json_extract(document, '$.states[*]') ELSE [] END AS states
    FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
          FROM poll_snapshots))"""

_POLLED_VECTORS = f"""(
    SELECT poll_id, CAST(pos - 1 AS INT) AS pos, poll_time,
           CASE WHEN json_type(vector) = 'ARRAY' THEN CAST(json_array_length(vector) AS INT) END AS slot_count,
           {_text(0)} AS icao24, {_text(1)} AS callsign, {_text(2)} AS origin_country,
           {_parse_timestamp(3)} AS time_position, {_parse_timestamp(4)} AS last_contact,
           {_parse_number(5)} AS longitude, {_parse_number(6)} AS latitude, {_parse_number(7)} AS baro_altitude,
           {_parse_boolean(8)} AS on_ground, {_parse_number(9)} AS velocity, {_parse_number(10)} AS heading, {_parse_number(11)} AS vertical_rate,
           CASE WHEN kinds[13] = 'ARRAY' AND len(list_filter(json_extract(vector, '$[12][*]'),
                    lambda item: json_type(item) != 'NULL' AND NOT {_is_integer('item')})) = 0
                THEN TRY_CAST(json_extract(vector, '$[12]') AS INT[]) END AS sensors,
           {_parse_number(13)} AS geo_altitude, {_text(14)} AS squawk, {_parse_boolean(15)} AS spi,
           CASE WHEN {_is_integer("json_extract(vector, '$[16]')")} THEN CAST({_parse_number(16)} AS INT) END
               AS position_source,
           kinds
    FROM (SELECT *, json_type(vector, '$[*]') AS kinds, json_extract_string(vector, '$[*]') AS texts
          FROM (SELECT poll_id, poll_time, unnest(states) AS vector, generate_subscripts(states, 1) AS pos
                FROM {POLLS})))"""

KEPT_VECTORS = f"""(
    SELECT * REPLACE ({trim_to_null('callsign')} AS callsign) FROM {_POLLED_VECTORS} v
    WHERE slot_count >= 17 AND length(icao24) BETWEEN 1 AND 10 AND last_contact IS NOT NULL AND {IN_BOUNDING_BOX}
      AND kinds[2] IN ('NULL', 'VARCHAR') AND coalesce(length({trim_to_null('v.callsign')}), 0) <= 20
      AND (kinds[9] = 'NULL' OR NOT on_ground)
      AND (kinds[10] = 'NULL' OR isfinite(velocity)) AND (kinds[11] = 'NULL' OR isfinite(heading)))"""

POLLED_POSITIONS = first(
    KEPT_VECTORS, "icao24, last_contact", "poll_time, poll_id, pos"
)

_VALIDATED_VECTORS = f"""(
    SELECT *, CASE WHEN coalesce(icao24, '') = '' OR last_contact IS NULL THEN 'no_key'
                   WHEN longitude IS NULL OR latitude IS NULL THEN 'no_position'
                   WHEN NOT ({IN_BOUNDING_BOX}) THEN 'outside_box'
                   WHEN on_ground THEN 'on_ground'
                   WHEN length(icao24) > 10 OR length(callsign) > 20
                        OR NOT isfinite(velocity) OR NOT isfinite(heading) THEN 'bad_value' END AS reason
    FROM (SELECT * REPLACE ({trim_to_null('callsign')} AS callsign) FROM state_vectors))"""

USABLE_VECTORS = f"(SELECT * FROM {_VALIDATED_VECTORS} WHERE reason IS NULL)"
FIRST_USABLE_VECTORS = first(
    USABLE_VECTORS, "icao24, last_contact", "poll_time, vector_id"
)

READ_SNAPSHOTS = f"SELECT * EXCLUDE (kinds) FROM {_POLLED_VECTORS}"

INGEST_SNAPSHOTS = f"SELECT {OBSERVATION_COLUMNS}, poll_time FROM {POLLED_POSITIONS}"

INGEST_STATS = f"""
    SELECT poll_id, feed_id, poll_time, len(states) AS fetched,
           coalesce(kept, 0) AS kept, coalesce(inserted, 0) AS inserted
    FROM {POLLS}
    LEFT JOIN (SELECT poll_id, count(*) AS kept FROM {KEPT_VECTORS} GROUP BY 1) USING (poll_id)
    LEFT JOIN (SELECT poll_id, count(*) AS inserted
               FROM {POLLED_POSITIONS} ANTI JOIN flight_positions USING (icao24, last_contact)
               GROUP BY 1) USING (poll_id)
    WHERE good
"""

FILTER_BBOX = f"""
    SELECT vector_id, icao24, last_contact, longitude, latitude FROM state_vectors
    WHERE longitude IS NULL OR latitude IS NULL OR {IN_BOUNDING_BOX}
"""

VALIDATE_VECTORS = (
    f"SELECT DISTINCT vector_id, icao24, callsign, reason FROM {_VALIDATED_VECTORS}"
)

NORMALIZE_POSITIONS = f"SELECT {OBSERVATION_COLUMNS}, vector_id FROM {USABLE_VECTORS}"

DEDUPE_OBSERVATIONS = f"""
    WITH received AS (SELECT DISTINCT * FROM state_vectors WHERE icao24 != '' AND last_contact IS NOT NULL)
    SELECT icao24, last_contact, f.vector_id, f.poll_time, f.velocity, f.longitude, f.latitude, count(*) AS copies,
           count(*) FILTER (r.velocity IS DISTINCT FROM f.velocity) AS corrections, max(r.poll_time) AS last_poll_time
    FROM {first('received', 'icao24, last_contact', 'poll_time, vector_id')} f
    JOIN received r USING (icao24, last_contact) GROUP BY ALL
"""

APPEND_POSITIONS = f"""
    SELECT {OBSERVATION_COLUMNS}, vector_id FROM {FIRST_USABLE_VECTORS} ANTI JOIN flight_positions USING (icao24, last_contact)
"""

UNSEEN_ROWS = f"SELECT icao24, last_contact FROM ({APPEND_POSITIONS})"

UPSERT_AIRCRAFT_STATE = f"""
    WITH state AS {first('flight_positions', 'icao24', 'last_contact DESC')},
    winners AS (
        SELECT c.*, CASE WHEN s.icao24 IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM {first(USABLE_VECTORS, 'icao24', 'last_contact DESC, poll_time, vector_id')} c
        LEFT JOIN state s ON s.icao24 = c.icao24 WHERE s.icao24 IS NULL OR c.last_contact > s.last_contact)
    SELECT {OBSERVATION_COLUMNS}, action FROM winners
    UNION ALL SELECT {OBSERVATION_COLUMNS}, 'unchanged' FROM state ANTI JOIN winners USING (icao24)
"""

FEED_HEALTH = f"""
    SELECT feed_id, {day('poll_time')} AS day, count(*) AS polls, count(*) FILTER (p.good) AS good,
           count(*) FILTER (p.good AND len(states) = 0) AS empty, count(*) FILTER (http_status = 429) AS rate_limited,
           count(*) FILTER (NOT p.good AND http_status IS DISTINCT FROM 429) AS failed,
           CAST(sum(len(states)) AS BIGINT) AS vectors, 2 * count(*) AS credits
    FROM {POLLS} p GROUP BY 1, 2
"""

_FEED_WINDOW = "(PARTITION BY feed_id ORDER BY poll_time, poll_id)"
FEED_OUTAGES = f"""
    SELECT first(poll_id ORDER BY poll_time, poll_id) AS first_poll_id, feed_id, min(poll_time) AS started_at,
           count(*) AS failed_polls, count(*) FILTER (http_status = 429) AS rate_limited,
           last(next_time ORDER BY poll_time, poll_id) AS recovered_at
    FROM (SELECT *, lead(poll_time) OVER {_FEED_WINDOW} AS next_time FROM {assign_run_ids(POLLS, 'good = lag(good) OVER w', _FEED_WINDOW)})
    WHERE NOT good GROUP BY feed_id, run
"""

VECTOR_QUALITY = f"""
    SELECT {hour('poll_time')} AS hour_start, position_source, count(*) AS vectors,
           count(*) FILTER (coalesce(icao24, '') = '' OR last_contact IS NULL) AS no_key,
           count(*) FILTER ((isfinite(longitude) AND isfinite(latitude)) IS NOT TRUE) AS no_position,
           count(*) FILTER (isfinite(velocity) IS NOT TRUE) AS no_speed,
           count(*) FILTER ({trim_to_null('callsign')} IS NULL) AS no_callsign,
           count(*) FILTER (on_ground) AS grounded,
           count(*) FILTER ({gap('time_position', 'last_contact')} > 25) AS stale_fix,
           count(*) FILTER (last_contact > poll_time) AS early,
           count(*) FILTER ({gap('last_contact', 'poll_time')} > 85) AS late
    FROM (SELECT DISTINCT * FROM state_vectors) GROUP BY 1, 2
"""

# Exact counts used to check the accuracy of the heavy-hitter estimates.
VECTORS_PER_ADDRESS = "SELECT icao24, count(*) AS vectors FROM state_vectors WHERE icao24 != '' GROUP BY 1"
