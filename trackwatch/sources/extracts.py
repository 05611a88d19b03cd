"""Position extracts partitioned by sector, so that single-sector reads benefit from partition pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from trackwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from trackwatch.sources.files import escape_glob

_EXTRACT_SCHEMA = record(
    sector_code=STRING,
    id=LONG,
    icao24=STRING,
    last_contact=TIMESTAMP,
    longitude=DOUBLE,
    latitude=DOUBLE,
)


def _encode_partition_value(sector_code: Column) -> Column:
    """Hex-encode a sector code. Raw codes are unsafe in directory names: they may be empty or differ only in case."""
    return concat(lit("x"), F.hex(sector_code))


def write_sector_extract(memberships: DataFrame, path: str) -> None:
    """Write one partition per sector to a new ``path``. Spark splits skewed sectors across several tasks."""
    df = memberships.select(
        *_EXTRACT_SCHEMA.names,
        _encode_partition_value(col("sector_code")).alias("sector"),
    )
    df.hint("rebalance", "sector").write.partitionBy("sector").parquet(path)


def read_sector_extract(
    spark: SparkSession, path: str, sector_code: str | None = None
) -> DataFrame:
    """Read the full extract, or only the partition for ``sector_code`` if given."""
    df = spark.read.schema(record(_EXTRACT_SCHEMA, sector=STRING)).parquet(
        escape_glob(path)
    )
    if sector_code is not None:
        df = df.filter(col("sector") == _encode_partition_value(lit(sector_code)))
    return df.drop("sector")
