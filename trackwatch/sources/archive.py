"""Read-only telemetry archive with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackwatch import schemas
from trackwatch.session import new_scratch_path, run_concurrently
from trackwatch.sources.store import Store


@dataclass(frozen=True)
class Archive:
    """Exposes each archived table as a DataFrame with its declared schema."""

    spark: SparkSession
    path: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{table_name}.parquet"
        )

    @property
    def polls(self) -> DataFrame:
        return self._read("poll_snapshots", schemas.POLL)

    @property
    def vectors(self) -> DataFrame:
        return self._read("state_vectors", schemas.VECTOR)

    @property
    def positions(self) -> DataFrame:
        return self._read("flight_positions", schemas.POSITION)

    @property
    def events(self) -> DataFrame:
        return self._read("anomaly_events", schemas.EVENT)

    @property
    def reviews(self) -> DataFrame:
        return self._read("event_reviews", schemas.REVIEW)

    @property
    def shown_alerts(self) -> DataFrame:
        return self._read("shown_alerts", schemas.DISPLAYED_ALERT)

    @property
    def sectors(self) -> DataFrame:
        return self._read("sectors", schemas.SECTOR)

    @property
    def drafts(self) -> DataFrame:
        return self._read("sector_drafts", schemas.SECTOR_DRAFT)

    @property
    def legacy_positions(self) -> DataFrame:
        """Legacy position history in its original schema, which determines the migrations it needs."""
        return self.spark.read.parquet(f"{self.path}/legacy_positions.parquet")

    def working_store(self, *table_names: str) -> Store:
        """Create a scratch store in the shared directory, seeded with copies of the named tables."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        run_concurrently(
            self.spark,
            lambda name: getattr(store, name).append(getattr(self, name)),
            table_names,
        )
        return store
