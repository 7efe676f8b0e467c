"""Select data that is small enough to fit on every executor, and broadcast it."""

import pickle
from typing import Any

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.operators.staging import stage


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class definition, since executors may not have this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def get_most_frequent_keys(
    partial_counts: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return up to ``limit`` keys with their summed ``n``. No omitted key has a higher total than a returned one.

    To avoid a global sort, totals are grouped into at most 505 log-scale buckets (eight per doubling).
    Whole buckets are selected from highest to lowest while they fit within ``limit``.
    """
    counts = stage(partial_counts.groupBy(key).agg(F.sum("n").alias("n")))
    log_bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(counts.groupBy(log_bucket).count().collect(), reverse=True)
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    return counts.filter(
        log_bucket.isin([bucket for bucket, _ in histogram[:n_selected]])
    )
