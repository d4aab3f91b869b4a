"""Making Python task code available on executors.

Modules that define Python UDFs register themselves here so their functions are
serialised by value with each task; executors then run them without having
this package installed.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value`` to tasks. It may hold objects of this package's own
    classes; call it once per task."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


ship_by_value(__name__)
