"""Broadcast models and lookup tables to executors that may not have this package installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definition.

    A standard broadcast pickles the class by reference, so executors would have to import it.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))


@dataclass(frozen=True)
class _PickleByValue:
    """A wrapper that serializes ``value`` with cloudpickle and unpickles to the unwrapped value."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
