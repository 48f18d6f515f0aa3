"""Session settings for running the warehouse jobs at scale.

The jobs rely on adaptive query execution: shuffles start with many partitions and are
coalesced to the advisory size at run time, skewed join partitions are split, and joins
whose measured side is small become broadcasts. Streaming state lives in RocksDB so large
per-device and per-window state spills to local disk instead of the JVM heap.
"""

from __future__ import annotations

import math

# Target size of one shuffle partition and of one file split.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions(input_bytes: int, floor: int = 200) -> int:
    """Initial shuffle partitions for an input of the given size; AQE coalesces them."""
    return max(floor, math.ceil(input_bytes / PARTITION_BYTES))


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Settings for a session whose largest job reads about `input_bytes`."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def configure(builder, input_bytes: int):
    """Apply `scale_conf` to a SparkSession builder; returns the builder."""
    for k, v in scale_conf(input_bytes).items():
        builder = builder.config(k, v)
    return builder
