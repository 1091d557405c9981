"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value along with its code, using cloudpickle as Spark does for task functions.

    A worker reuses the value across successive tasks that use it, including anything the value has built or cached.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
