"""Base classes for services that apply batch operators to each micro-batch with exactly-once semantics.

Spark's stateful operators keep each key's state in a single task, load a whole batch before evicting any
state, and rely on a global, millisecond-precision watermark that a single future-dated vector advances
for all keys. These services instead persist the last few seconds of rows between batches in a small state
table next to their checkpoint, and run the same time-sliced operators as the batch jobs.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trackwatch.functions.times import from_micros
from trackwatch.jobs.migration import migrate_store
from trackwatch.session import new_scratch_path
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.store import Store
from trackwatch.sources.table import Table


class Service(ABC):
    """A streaming job that can stop at any point and resume without losing or duplicating rows.

    A batch is committed when its state (``memory``) and metadata (``notes``) are saved, which happens
    atomically after ``step`` has written its output. Spark retries an uncommitted batch from the same
    state, so ``step`` only needs its writes to be idempotent.
    """

    name: ClassVar[str]
    memory_schema: ClassVar[StructType] = StructType()

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self.store = store
        self.settings = settings
        self.checkpoint = f"{store.path}/checkpoints/{self.name}"
        self.memory = store.memory(self.name, self.memory_schema)
        if not self.memory.notes():
            # Batch IDs restart with a new checkpoint, so outputs need a unique writer ID per checkpoint.
            self.memory.save({"writer": uuid.uuid4().hex})
        self.notes: dict[str, Any] = self.memory.notes()

    @abstractmethod
    def step(self, batch_df: DataFrame) -> DataFrame | None:
        """Process one micro-batch and return the rows to keep as state for the next, if any."""

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start a query that processes new data every cycle interval until stopped."""
        return (
            self._writer(stream)
            .trigger(processingTime=f"{self.settings.cycle_interval} seconds")
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()

    def finish(self) -> None:
        """Flush pending output at end of input. A no-op by default, as most services buffer no output."""

    @property
    def clock(self) -> datetime | None:
        """The maximum timestamp seen by ``advance_clock``."""
        return from_micros(self.notes["clock"]) if "clock" in self.notes else None

    def advance_clock(self, df: DataFrame, time_col: Column | str) -> datetime | None:
        """Advance the clock to the maximum ``time_col`` in ``df``, if that is later, and return the clock."""
        max_micros = df.agg(F.max(unix_micros(time_col))).first()[0]
        if max_micros is not None:
            self.notes["clock"] = max(max_micros, self.notes.get("clock", max_micros))
        return self.clock

    def with_memory(self, df: DataFrame) -> DataFrame:
        """Union the saved state with the matching columns of ``df``."""
        return self.memory.read().unionByName(df.select(*self.memory_schema.names))

    def emit(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` idempotently, so retrying this batch writes no duplicates."""
        table.append(df, self.label)

    @property
    def label(self) -> str:
        """The idempotency key of the current batch, stable across retries."""
        return f"{self.notes['writer']}-{self.notes.get('batch')}"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.foreachBatch(self._run_batch)
        return writer.option("checkpointLocation", f"{self.checkpoint}/progress")

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.notes = self.memory.notes()
        if batch_id > self.notes.get("batch", -1):
            self.notes["batch"] = batch_id
            state_df = self.step(batch_df)
            self.memory.save(self.notes, state_df)
        else:
            # Upstream stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()


class StoreService(ABC):
    """A service that reads its input from the store's tables.

    Each cycle reads the current table contents, like a batch job. Unlike a file stream, it therefore sees migrated
    and compacted rows and excludes pruned ones.
    """

    name: ClassVar[str]

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self.store, self.settings, self.memory = (
            store,
            settings,
            store.memory(self.name),
        )
        migrate_store(store)

    @abstractmethod
    def cycle(self) -> None:
        """Process the store's latest data. Implementations must be idempotent."""

    def start(self) -> StreamingQuery:
        """Start a query that runs one cycle per trigger until stopped."""
        spark = self.store.spark
        rate_stream = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        writer = rate_stream.writeStream.foreachBatch(lambda *_: self.cycle())
        writer = writer.option("checkpointLocation", new_scratch_path(spark, self.name))
        return writer.trigger(
            processingTime=f"{self.settings.cycle_interval} seconds"
        ).start()
