"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BINARY = BinaryType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# An observation is one aircraft at one timestamp. This is the unique key for positions, events and alerts.
OBSERVATION_KEY = ["icao24", "last_contact"]
COORDINATE_COLUMNS = ["longitude", "latitude"]

POLL = record(
    poll_id=LONG, feed_id=LONG, poll_time=TIMESTAMP, http_status=INT, body=STRING
)

# State vector fields, in the order a feed sends them.
VECTOR_FIELDS = record(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=TIMESTAMP,
    last_contact=TIMESTAMP,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    heading=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=INT,
)
VECTOR = record(record(vector_id=LONG, poll_time=TIMESTAMP), VECTOR_FIELDS)
REJECTED_VECTOR = record(VECTOR, reason=STRING)

OBSERVATION = record(
    icao24=STRING,
    callsign=STRING,
    velocity=DOUBLE,
    heading=DOUBLE,
    last_contact=TIMESTAMP,
    longitude=DOUBLE,
    latitude=DOUBLE,
)
POSITION = record(record(id=LONG), OBSERVATION)
# Lineage columns: arrival time and source poll, typed vector or response file. Null for imported history.
STORED_POSITION = record(
    POSITION, poll_time=TIMESTAMP, poll_id=LONG, vector_id=LONG, source_file=STRING
)

EVIDENCE = record(
    icao24=STRING,
    callsign=STRING,
    prev_velocity=DOUBLE,
    new_velocity=DOUBLE,
    delta_v=DOUBLE,
    time_gap_seconds=DOUBLE,
    implied_accel=DOUBLE,
    threshold=DOUBLE,
    prev_contact=TIMESTAMP,
    last_contact=TIMESTAMP,
)
EVENT = record(record(id=LONG), EVIDENCE, detected_at=TIMESTAMP)
ALERT = record(
    icao24=STRING,
    last_contact=TIMESTAMP,
    detected_at=TIMESTAMP,
    summary=STRING,
    line=STRING,
)
DISPLAYED_ALERT = record(icao24=STRING, detected_at=TIMESTAMP)
REVIEW = record(review_id=LONG, event_id=LONG, reviewed_at=TIMESTAMP, verdict=STRING)
POLL_STATS = record(
    poll_id=LONG,
    feed_id=LONG,
    poll_time=TIMESTAMP,
    fetched=LONG,
    kept=LONG,
    inserted=LONG,
)
UNREADABLE_FILE = record(source_file=STRING, saved_at=TIMESTAMP)

# The exterior ring comes first, followed by any holes. x is longitude and y is latitude.
RINGS = ArrayType(ArrayType(record(x=DOUBLE, y=DOUBLE)))
SECTOR = record(id=LONG, code=STRING, name=STRING, rings=RINGS)
STORED_SECTOR = record(SECTOR, draft_id=LONG)
SECTOR_DRAFT = record(draft_id=LONG, code=STRING, name=STRING, wkt=STRING)

ANOMALY_DETAILS = record(
    prev_velocity=DOUBLE,
    new_velocity=DOUBLE,
    delta_v=DOUBLE,
    time_gap_seconds=DOUBLE,
    implied_accel=DOUBLE,
    threshold=DOUBLE,
    detected_at=TIMESTAMP,
    summary=STRING,
)
BOARD = record(
    record(OBSERVATION, sector_code=STRING, sector_name=STRING, is_anomaly=BOOLEAN),
    ANOMALY_DETAILS,
)
BOARD_CHANGE = record(
    refresh_time=TIMESTAMP,
    icao24=STRING,
    change=STRING,
    was_flagged=BOOLEAN,
    is_flagged=BOOLEAN,
)
LAST_KNOWN_POSITION = record(
    icao24=STRING,
    last_contact=TIMESTAMP,
    callsign=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
)
LOST_CONTACT = record(LAST_KNOWN_POSITION, lost_at=TIMESTAMP)

# A null code means the position is outside all sectors.
CROSSING = record(
    icao24=STRING,
    last_contact=TIMESTAMP,
    prev_contact=TIMESTAMP,
    from_code=STRING,
    to_code=STRING,
)
LABELLED_POSITION = record(POSITION, sector_code=STRING)
LOCATED_EVENT = record(icao24=STRING, detected_at=TIMESTAMP, sector_code=STRING)
SECTOR_HOUR = record(
    sector_code=STRING, hour_start=TIMESTAMP, positions=LONG, aircraft=LONG
)
AIRCRAFT_SKETCH = record(
    sector_code=STRING, hour_start=TIMESTAMP, positions=LONG, sketch=BINARY
)
SECTOR_MINUTE = record(
    sector_code=STRING, minute_start=TIMESTAMP, aircraft=LONG, observations=LONG
)
ALERT_LOAD = record(
    window_start=TIMESTAMP, sector_code=STRING, events=LONG, aircraft=LONG
)
