"""Helpers for estimating input size and choosing partition counts."""

from pyspark.sql import DataFrame

# Spark creates too few splits below the per-core threshold. Partitions below the minimum are not worth a task.
_REPARTITION_THRESHOLD_BYTES = 2 * 2**20
_MIN_PARTITION_BYTES = 2**16


def estimate_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``: its share of the input files, or a huge value if unknown."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(frame: DataFrame) -> bool:
    """Return whether the input of ``frame`` is too small for Spark to split across all cores."""
    return (
        _input_bytes(frame) < _default_parallelism(frame) * _REPARTITION_THRESHOLD_BYTES
    )


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Larger inputs are not shuffled."""
    num_partitions = min(
        _default_parallelism(frame), _input_bytes(frame) // _MIN_PARTITION_BYTES
    )
    return (
        frame.repartition(num_partitions, *keys)
        if num_partitions > 1 and is_small(frame)
        else frame
    )


def _default_parallelism(frame: DataFrame) -> int:
    return frame.sparkSession.sparkContext.defaultParallelism


def _input_bytes(frame: DataFrame) -> int:
    scans = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
