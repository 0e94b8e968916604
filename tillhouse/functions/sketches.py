"""Shared constants and helpers for jobs that build sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB.
HLL_BITS = 14

_PARTITIONS_PER_GROUP = 1_000


def sketch_merge_key() -> Column:
    """Return a grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return F.floor(F.spark_partition_id() / _PARTITIONS_PER_GROUP)
