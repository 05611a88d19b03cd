"""A bounded-size Bloom filter for dropping rows with no matching join key before a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

# Each key sets three bits in one 64-bit cell. The bit indices are the key's 6-bit fields at these offsets.
_SHIFTS = (40, 46, 52)
_MAX_CELLS = 2**22


class BloomFilter:
    """A blocked Bloom filter of at most 32 MiB, built from a single-column DataFrame of 64-bit hashes.

    There are no false negatives. The false positive rate climbs beyond roughly ten million keys.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._cells = np.zeros(
            min(1 << keys.count().bit_length(), _MAX_CELLS), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        key_masks = keys.toDF("key").selectExpr(
            f"key & {len(self._cells) - 1} AS cell", f"{mask_expr} AS bits"
        )
        cells = key_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        self._cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self._cells[keys & (len(self._cells) - 1)]
        return (
            np.bitwise_and.reduce([cells >> (keys >> shift & 63) for shift in _SHIFTS])
            & 1
            == 1
        )

    def may_hold_column(self, keys: Column) -> Column:
        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy()))

        return arrow_udf(might_contain, "boolean")(keys)
