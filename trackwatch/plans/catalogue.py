"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trackwatch.plans import (
    board,
    detection,
    ingest,
    learning,
    maintenance,
    sectors,
    streams,
    tracks,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        detection,
        board,
        sectors,
        tracks,
        maintenance,
        learning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
}
