"""Replay stored tables as streams to run a service over recorded traffic."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros

from trackwatch.functions.numbers import bucket_index
from trackwatch.session import SMALL_ROW_GROUP_OPTIONS, new_scratch_path
from trackwatch.sources.files import Folder
from trackwatch.sources.landing import Landing

# Stateful operators load a whole batch before evicting state, so batch size must not grow with the table.
_ROWS_PER_CORE = 1_000_000
# Use at least two batches so that even the smallest replay exercises stopping and resuming the service.
_MIN_BATCHES = 2


class Replay:
    """Replays a table as a file stream in ``installments`` batches of roughly equal size, ordered by ``time``.

    By default, the number of batches is derived from the row count and the cluster's parallelism.
    """

    def __init__(
        self, df: DataFrame, time: str, installments: int | None = None
    ) -> None:
        spark = df.sparkSession
        if installments is None:
            rows_per_batch = _ROWS_PER_CORE * spark.sparkContext.defaultParallelism
            installments = max(math.ceil(df.count() / rows_per_batch), _MIN_BATCHES)
        self.installments = installments
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._folder.make("landed")
        time_micros = unix_micros(time)
        percentiles = [
            batch_index / installments for batch_index in range(installments)
        ]
        lower_bounds = df.agg(
            percentile_approx(time_micros, percentiles, 100 * installments)
        ).first()[0] or [0]
        bucketed = df.withColumn(
            "installment", bucket_index(time_micros, lower_bounds[1:])
        ).hint("rebalance", "installment")
        bucketed.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(
            "installment"
        ).parquet(f"{self._folder.path}/waiting")
        self.stream = Landing(spark, f"{self._folder.path}/landed").stream(df.schema)

    def deliver(self, batch_index: int) -> None:
        """Move all files of one batch into the landing zone with a single rename."""
        partition_dir = f"installment={batch_index}"
        if self._folder.exists(f"waiting/{partition_dir}"):
            self._folder.rename(f"waiting/{partition_dir}", f"landed/{partition_dir}")


def replay_batches(*replays: Replay) -> Iterator[int]:
    """On each iteration, deliver the next batch of every replay and yield its index."""
    for batch_index in range(max(replay.installments for replay in replays)):
        for replay in replays:
            replay.deliver(batch_index)
        yield batch_index
