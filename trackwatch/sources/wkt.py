"""Parse and validate sector drafts with WKT geometry: ``POLYGON((x y, ...), (hole), ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from trackwatch import schemas

MAX_CODE_LENGTH = 10
MAX_NAME_LENGTH = 80

# Seed sectors for a new store: octagons around the four major terminal areas in the default
# bounding box. Each entry is (code, name, vertices as longitude/latitude pairs).
DEFAULT_SECTORS = (
    (
        "N90",
        "New York TRACON",
        "-73.18 40.75, -73.3909 41.1389, -73.9 41.3, -74.4091 41.1389, -74.62 40.75, "
        "-74.4091 40.3611, -73.9 40.2, -73.3909 40.3611, -73.18 40.75",
    ),
    (
        "A90",
        "Boston TRACON",
        "-70.41 42.37, -70.5857 42.6882, -71.01 42.82, -71.4343 42.6882, -71.61 42.37, "
        "-71.4343 42.0518, -71.01 41.92, -70.5857 42.0518, -70.41 42.37",
    ),
    (
        "PHL",
        "Philadelphia TRACON",
        "-74.66 39.87, -74.8299 40.1882, -75.24 40.32, -75.6501 40.1882, -75.82 39.87, "
        "-75.6501 39.5518, -75.24 39.42, -74.8299 39.5518, -74.66 39.87",
    ),
    (
        "PCT",
        "Potomac TRACON",
        "-76.3 38.95, -76.505 39.3389, -77.0 39.5, -77.495 39.3389, -77.7 38.95, "
        "-77.495 38.5611, -77.0 38.4, -76.505 38.5611, -76.3 38.95",
    ),
)

# These patterns avoid repeated groups, so long input cannot overflow the regex engine's stack.
_POLYGON_PATTERN = r"(?is)\A\s*+POLYGON\s*+\(\s*+\((.*)\)\s*+\)\s*+\z"
_RING_SEPARATOR = r"\)\s*+,\s*+\("
_NUMBER_PATTERN = r"([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)"
_POINT_PATTERN = rf"\A\s*+{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}\s*+\z"

# Malformed input parses to a point with a null coordinate.
_RINGS_EXPR = f"""
    transform(split(regexp_extract(wkt, r'{_POLYGON_PATTERN}', 1), r'{_RING_SEPARATOR}'), ring ->
        transform(split(ring, ','), point -> named_struct(
            'x', try_cast(regexp_extract(point, r'{_POINT_PATTERN}', 1) AS double),
            'y', try_cast(regexp_extract(point, r'{_POINT_PATTERN}', 2) AS double))))
"""
_REJECTION_REASON_EXPR = f"""
    CASE WHEN code IS NULL OR length(code) > {MAX_CODE_LENGTH} THEN 'bad_code'
         WHEN name IS NULL OR length(name) > {MAX_NAME_LENGTH} THEN 'bad_name'
         WHEN forall(flatten(rings), p -> abs(p.x) < double('inf') AND abs(p.y) < double('inf'))
              IS NOT TRUE THEN 'bad_wkt'
         WHEN exists(rings, ring -> size(ring) < 4) THEN 'short_ring'
         WHEN exists(rings, ring -> element_at(ring, 1) != element_at(ring, -1)) THEN 'open_ring'
    END
"""


def create_default_drafts(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_SECTORS`` as a DataFrame of drafts ready for registration."""
    rows = [
        (draft_id, code, name, f"POLYGON(({vertices}))")
        for draft_id, (code, name, vertices) in enumerate(DEFAULT_SECTORS, start=1)
    ]
    return spark.createDataFrame(rows, schemas.SECTOR_DRAFT)


def load_sectors(drafts: DataFrame) -> DataFrame:
    """Parse and validate drafts, returning ``rings`` for valid rows and a rejection ``reason`` for the rest."""
    validated = drafts.withColumn("rings", expr(_RINGS_EXPR)).withColumn(
        "reason", expr(_REJECTION_REASON_EXPR)
    )
    rings = when(isnull("reason"), col("rings"))
    return validated.select("draft_id", "code", "name", "reason", rings.alias("rings"))
