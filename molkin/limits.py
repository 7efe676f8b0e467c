"""Size thresholds at which operators switch strategy. They affect speed and memory use, never results.

Each one is a Spark config setting, so it can be tuned per cluster with ``--conf``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark config key and the default to use when the session does not set it."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Inputs whose files are smaller than this cannot overload a task, so skew detection is skipped.
SMALL_INPUT_BYTES = Limit("spark.molkin.smallInputBytes", 16 * 1024 * 1024)

# Maximum rows per key that a single task may sort or join. Larger keys are split.
KEY_ROWS = Limit("spark.molkin.keyRows", 250_000)

# Target rows per shuffle task when grouping or sorting a known row count, regardless of the session's partition count.
TASK_ROWS = Limit("spark.molkin.taskRows", 500_000)

# Maximum fingerprints (256 bytes each) in a broadcast or on one side of a tile.
TILE_FINGERPRINTS = Limit("spark.molkin.tileFingerprints", 65_536)

# Maximum rows per key on one side of a many-to-many join. The cost is quadratic in this number.
BUCKET_ROWS = Limit("spark.molkin.bucketRows", 4_096)

# Number of incremental writes an upserted table accumulates before they are compacted into a full version.
TABLE_ADDITIONS = Limit("spark.molkin.tableAdditions", 24)
