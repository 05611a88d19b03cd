"""GeoJSON writers and readers for the flight board, sectors and tracks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from trackwatch.functions.numbers import finite_or_null
from trackwatch.functions.times import iso_time
from trackwatch.operators.keys import with_rank
from trackwatch.schemas import DOUBLE, ANOMALY_DETAILS
from trackwatch.session import checkpoint, run_concurrently
from trackwatch.sources.files import escape_glob

_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "]}"


def _build_feature(
    geometry_type: str, coordinates: Column, *properties: Column | str
) -> Column:
    geometry = struct(
        lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct(*properties).alias("properties"),
    )
    return to_json(feature, {"ignoreNullFields": "false"})


def _finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return finite_or_null(col_name).alias(col_name)


def _format_time(col_name: str) -> Column:
    return iso_time(col_name).alias(col_name)


def flight_features(board: DataFrame) -> DataFrame:
    """Return ``icao24`` and a Point ``feature`` per aircraft. Only flagged aircraft have an ``anomaly`` property."""
    point = array(finite_or_null("longitude"), finite_or_null("latitude"))
    motion_cols = [
        _finite_or_null("velocity"),
        _finite_or_null("heading"),
        _format_time("last_contact"),
    ]
    properties = [
        "icao24",
        "callsign",
        *motion_cols,
        col("sector_name").alias("sector"),
        "sector_code",
        "is_anomaly",
    ]
    metric_cols = [
        _finite_or_null(field.name)
        for field in ANOMALY_DETAILS
        if field.dataType == DOUBLE
    ]
    anomaly = struct(*metric_cols, _format_time("detected_at"), "summary").alias(
        "anomaly"
    )
    flagged = _build_feature("Point", point, *properties, anomaly)
    unflagged = _build_feature("Point", point, *properties)
    return board.select(
        "icao24", when(col("is_anomaly"), flagged).otherwise(unflagged).alias("feature")
    )


def sector_features(sectors: DataFrame) -> DataFrame:
    """Return ``code`` and a Polygon ``feature`` per sector."""
    rings = expr(
        "transform(rings, ring -> transform(ring, point -> array(point.x, point.y)))"
    )
    return sectors.select(
        "code", _build_feature("Polygon", rings, "code", "name").alias("feature")
    )


def track_features(tracks: DataFrame) -> DataFrame:
    """Return a LineString ``feature`` for each row of ``track_lines``."""
    feature = _build_feature(
        "LineString",
        col("coordinates"),
        "icao24",
        _format_time("started_at"),
        _format_time("ended_at"),
    )
    return tracks.select(feature.alias("feature"))


def write_lines(features: DataFrame, path: str) -> None:
    """Write newline-delimited features to a new directory. File name order preserves any sort order."""
    features.select("feature").write.text(path)


def write_flights(board: DataFrame, path: str) -> None:
    """Export the board to a new directory, sorted by ``icao24``: ``lines`` for tools and ``collection`` for maps."""
    features = checkpoint(flight_features(board))
    lines_job = partial(write_lines, features.orderBy("icao24"), f"{path}/lines")
    run_concurrently(
        board.sparkSession,
        call,
        [
            lines_job,
            partial(write_collection, features, f"{path}/collection", "icao24"),
        ],
    )


def write_collection(features: DataFrame, path: str, order: str) -> None:
    """Write one FeatureCollection to a new directory, sorted by the unique column ``order``.

    A small collection is a single file. A large one is written in parallel, as part files that form the
    document when concatenated in file name order.
    """
    min_key = features.agg(F.min(order)).first()[0]
    separator = when(col(order) == lit(min_key), "").otherwise(",")
    feature_lines = features.select(
        lit(1).alias("part"), order, concat(separator, "feature").alias("line")
    )
    envelope = features.sparkSession.sql(
        "VALUES (0, ?), (2, ?) AS frame(part, line)", [_OPENING, _CLOSING]
    )
    document = feature_lines.unionByName(envelope, allowMissingColumns=True)
    document.orderBy("part", order).select("line").write.text(path)


def iter_collection_lines(features: DataFrame, order: str) -> Iterator[str]:
    """Yield the lines of a FeatureCollection of any size, fetching one sorted partition at a time."""
    yield f"{_OPENING}\n"
    for index, row in enumerate(
        features.orderBy(order).select("feature").toLocalIterator()
    ):
        yield f"{',' if index else ''}{row.feature}\n"
    yield f"{_CLOSING}\n"


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(escape_glob(path)).toDF("feature")


def _parsed(lines: DataFrame, array_depth: int, properties_ddl: str) -> DataFrame:
    coordinates_type = "array<" * array_depth + "double" + ">" * array_depth
    schema = f"geometry struct<coordinates: {coordinates_type}>, properties struct<{properties_ddl}>"
    parsed = lines.withColumn("_parsed", from_json("feature", schema))
    return parsed.select(
        *lines.columns, "_parsed.geometry.coordinates", "_parsed.properties.*"
    )


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``write_flights`` export and extract each feature's main fields. Timestamps remain strings."""
    properties_ddl = """
        icao24: string, callsign: string, last_contact: string, sector: string, is_anomaly: boolean,
        anomaly: struct<detected_at: string, summary: string>"""
    coordinate_exprs = ["coordinates[0] AS longitude", "coordinates[1] AS latitude"]
    return _parsed(_read_lines(spark, f"{path}/lines"), 1, properties_ddl).selectExpr(
        "icao24",
        "feature",
        "callsign",
        *coordinate_exprs,
        "last_contact",
        "sector",
        "is_anomaly",
        "anomaly.*",
    )


def read_track_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported tracks with their aircraft, start and end times, and point count."""
    properties_ddl = "icao24: string, started_at: timestamp, ended_at: timestamp"
    return _parsed(_read_lines(spark, path), 2, properties_ddl).selectExpr(
        "icao24", "started_at", "ended_at", "size(coordinates) AS points", "feature"
    )


def read_sector_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read exported sectors with their position in the collection (``place``) and their ring and point counts."""
    lines = spark.read.text(escape_glob(path)).filter(
        ~col("value").isin(_OPENING, _CLOSING)
    )
    lines_with_offsets = lines.selectExpr(
        "ltrim(',', value) AS feature",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
    )
    ranked = with_rank(
        lines_with_offsets, ["file_name", "file_block_start", "line"], "place"
    )
    size_exprs = ["size(coordinates) AS rings", "size(flatten(coordinates)) AS points"]
    return _parsed(ranked, 3, "code: string, name: string").selectExpr(
        "code", "place", "name", *size_exprs, "feature"
    )
