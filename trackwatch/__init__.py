"""Aircraft telemetry on Spark: ingest, anomaly detection, airspace sectors and a flight board."""

import sys

from pyspark import cloudpickle

from trackwatch.settings import BoundingBox, Settings

__all__ = ["BoundingBox", "Settings"]

# Pickle the array kernels by value so they ship with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
