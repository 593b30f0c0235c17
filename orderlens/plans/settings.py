"""Session settings sized for the input, applied only where the session leaves them unset.

The queries rely on adaptive execution for three things: coalescing small
shuffle partitions, splitting skewed join partitions (a shared guest account
can hold a large share of all orders), and switching to broadcast joins only
when a side's measured size is under the threshold. The shuffle partition
count and the file split size are sized from the input so partitions fit in
executor memory at any scale.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

MiB = 1024 * 1024
# Most bytes that a shuffle partition starts with. Every task writes a block for
# each partition, so a large run can't afford small ones.
SHUFFLE_PARTITION_BYTES = 512 * MiB
# Adaptive execution merges partitions up to this size and splits skewed ones to it.
ADVISORY_PARTITION_BYTES = 128 * MiB
# The largest shuffle of an analysis as a share of the Parquet input; 0.55 measured for first orders, less for others.
SHUFFLED_SHARE = 0.6
# Target bytes per file split when scanning Parquet.
FILE_SPLIT_BYTES = 256 * MiB


def recommended_conf(input_bytes: int, total_cores: int, shuffled_share: float = SHUFFLED_SHARE) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``total_cores`` task slots.

    Shuffle partitions are sized by what the largest shuffle writes,
    ``shuffled_share`` of the input: at most 512 MiB each, and three waves of
    tasks at least. Adaptive execution then merges those that turn out small.
    """
    partitions = max(ceil(input_bytes * shuffled_share / SHUFFLE_PARTITION_BYTES), 3 * total_cores, 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(FILE_SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_unset(spark: SparkSession, conf: dict[str, str]) -> dict[str, str]:
    """Set each entry not given when the session was built; returns the entries applied.

    Settings passed to the builder or to ``spark-submit`` win. Call this
    right after building the session, before running queries.
    """
    given = {k for k, _ in spark.sparkContext.getConf().getAll()}
    applied = {k: v for k, v in conf.items() if k not in given}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied
