"""Partitioning helpers that control task parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Keeps a tiny batch on a large cluster from becoming thousands of tasks and files.
MAX_FAN_OUT = 8


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to process if at least half the cores would otherwise be idle.

    The typical case is a single-file micro-batch. Large inputs and streams are returned unchanged. Call this before
    any wide transformation, because counting the partitions of a shuffled result triggers the shuffle.
    """
    if rows.isStreaming:
        return rows
    num_partitions = rows.rdd.getNumPartitions()
    num_tasks = _compute_task_count(num_partitions, rows)
    return rows.repartition(num_tasks) if 0 < num_partitions < num_tasks else rows


def target_task_count(rows: DataFrame) -> int:
    """Return the number of tasks that ``repartition_for_parallelism`` targets, which is at least one."""
    return _compute_task_count(rows.rdd.getNumPartitions(), rows)


def _compute_task_count(num_partitions: int, rows: DataFrame) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        (
            min(cores, MAX_FAN_OUT * num_partitions)
            if 2 * num_partitions <= cores
            else num_partitions
        ),
    )
