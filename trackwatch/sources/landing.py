"""Batch and streaming readers for landing zone directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Format of raw saved responses: one JSON document per file, without poll time or HTTP status.
RESPONSES_FORMAT = "responses"
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"


@dataclass(frozen=True)
class Landing:
    """Reads files recursively under ``path``, in any format that Spark supports.

    The ``responses`` format takes no schema and returns ``source_file``, ``saved_at`` and ``body``. With
    ``batch_bytes``, a stream processes its backlog in micro-batches of about that size, oldest files first.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    batch_bytes: int | None = None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all files currently in the landing zone as a batch."""
        if self.file_format == RESPONSES_FORMAT:
            # Only the text reader decompresses files, but it is several times slower to open each one.
            files = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
            if files.filter(
                col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
            ).isEmpty():
                return _select_response_columns(files, "content")
        return self._load(self.spark.read, schema)

    def stream(self, schema: StructType | None = None) -> DataFrame:
        """Return a streaming DataFrame in which each micro-batch reads the newly arrived files."""
        rate_limit_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        return self._load(self.spark.readStream.options(**rate_limit_options), schema)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType | None
    ) -> DataFrame:
        if self.file_format != RESPONSES_FORMAT:
            return reader.load(
                self.path, self.file_format, schema, recursiveFileLookup=True
            )
        return _select_response_columns(
            reader.text(self.path, wholetext=True, recursiveFileLookup=True), "value"
        )


def _select_response_columns(files: DataFrame, body_col: str) -> DataFrame:
    return files.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        "_metadata.file_modification_time AS saved_at",
        f"string({body_col}) AS body",
    )
