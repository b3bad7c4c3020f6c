"""Size thresholds at which operators switch execution strategy. They never affect results.

Each can be overridden in the Spark configuration under its ``key``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = Limit("spark.faultline.broadcastBytes", 64 << 20)

# Maximum rows of one group that a task holds in memory; larger groups are processed in chunks.
GROUP_ROWS = Limit("spark.faultline.groupRows", 50_000)

# Average rows per sort or aggregation task. Larger inputs increase the task count, not the task size.
TASK_ROWS = Limit("spark.faultline.taskRows", 250_000)

# Uncompressed bytes a task sorts when writing a partitioned table. Larger partitions are split into multiple files.
WRITE_BYTES = Limit("spark.faultline.writeBytes", 128 << 20)

# Maximum pairs (join matches or graph edges) that one task processes for a single key.
PAIRS_PER_TASK = Limit("spark.faultline.pairsPerTask", 1_000_000)

# Maximum periods per sensor or machine to compare a reading against. Longer histories use a sort instead.
KEY_PERIODS = Limit("spark.faultline.keyPeriods", 32)

# Split size for distributing uncompressed uploads across tasks.
SPLIT_BYTES = Limit("spark.faultline.splitBytes", 8 << 20)

# Gzip uploads larger than this are repartitioned after decompression.
GZIP_BYTES = Limit("spark.faultline.gzipBytes", 64 << 20)
