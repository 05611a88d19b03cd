"""State that a job or service persists between runs or batches."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackwatch.sources.files import Folder, escape_glob

_CHECKPOINT_GLOB = "[0-9]*"
_METADATA_FILE = "_notes.json"


class StateCheckpoint:
    """Progress metadata and optional state rows matching ``schema``, committed together atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self._spark = spark
        self._schema = schema
        self.root = Folder(spark, path)

    def notes(self) -> dict[str, Any]:
        latest_version = self.root.last_name(_CHECKPOINT_GLOB)
        return (
            self.root.read_json(f"{latest_version}/{_METADATA_FILE}")
            if latest_version
            else {}
        )

    def read(self) -> DataFrame:
        paths = (
            escape_glob(f"{self.root.path}/{name}")
            for name in self.root.names(_CHECKPOINT_GLOB)[-1:]
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def save(
        self, metadata: Mapping[str, Any], state_df: DataFrame | None = None
    ) -> None:
        """Commit a new checkpoint version. The previous version stays readable until the next save."""
        versions = self.root.names(_CHECKPOINT_GLOB)
        with self.root.publishing(
            f"{int(max(versions, default=0)) + 1:012d}"
        ) as staging_dir:
            if state_df is not None:
                state_df.to(self._schema).write.parquet(
                    f"{self.root.path}/{staging_dir}"
                )
            self.root.write_json(f"{staging_dir}/{_METADATA_FILE}", metadata)
        self.root.remove_own(versions[:-1])
