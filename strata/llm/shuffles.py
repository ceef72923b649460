"""Disk use of jobs that run many steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a step go as soon as it is done.

    Spark otherwise keeps them until the driver happens to collect garbage, so the executors' disks fill up
    over the rounds of an iteration. Every step in the block must end in a checkpoint, a written table or
    a result, since later steps can't reuse its shuffles. The session's own setting comes back at the end.
    """
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
