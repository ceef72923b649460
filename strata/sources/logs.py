"""Keyed logs: latest-row-per-key state kept as appended batches plus periodic snapshots.

A ``KeyedLog`` stores each batch of rows under ``batches/batch=<id>`` and, from time to time, a
snapshot holding only the winning row per key up to that batch under ``snapshots/upto=<id>``. Reading
takes the newest committed snapshot plus the batches after it and keeps the winning row per key.

Every ``compact_every`` batches a new snapshot is written if the batches since the last one have grown
as large as it. So a read scans about twice the state, plus ``compact_every`` batches, at most, and all
snapshots together cost in proportion to the rows appended, however many batches bring them.

The winner per key is the greatest row under ``order`` (nulls losing), then the latest batch; with
no ``order`` the latest batch wins. A row with ``_deleted = true`` is a tombstone: the key is absent
until a later row brings it back. Writing a batch id again replaces that batch, so replays are
harmless, and merging rows that lose changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.sources.tables import CODEC, Hdfs

DELETED = "_deleted"


class KeyedLog:
    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] | None = None, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order or [])
        self.compact_every = compact_every
        self._batch_bytes: dict[int, int] = {}

    @property
    def batches(self) -> str:
        return f"{self.path}/batches"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of rows; every ``compact_every`` batches also write a snapshot if it is due."""
        rows.write.mode("overwrite").parquet(f"{self.batches}/batch={batch_id:012d}", compression=CODEC)
        self._batch_bytes.pop(batch_id, None)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0 and self._snapshot_due(rows.sparkSession, batch_id):
            self._snapshot(rows.sparkSession, batch_id)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        """Use the log as a ``foreachBatch`` sink."""
        self.append(rows, batch_id)

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> tuple[int, str] | None:
        fs = Hdfs(spark)
        done = []
        for path, is_dir, _ in fs.list(self.snapshots):
            name = path.rstrip("/").split("/")[-1]
            if is_dir and name.startswith("upto=") and fs.exists(f"{path}/_SUCCESS"):
                mark = int(name.split("=")[1])
                if upto is None or mark <= upto:
                    done.append((mark, path))
        return max(done) if done else None

    def _snapshot_due(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the batches since the last snapshot are as large as it, or ``batch_id`` is written again and has one."""
        fs = Hdfs(spark)
        last = self._latest_snapshot(spark, batch_id - 1)
        if last is None or fs.exists(f"{self.snapshots}/upto={batch_id:012d}"):
            return True
        mark, folder = last
        later = range(mark + 1, batch_id + 1)
        for b in later:
            if b not in self._batch_bytes:
                self._batch_bytes[b] = fs.size(f"{self.batches}/batch={b:012d}")
        return sum(self._batch_bytes[b] for b in later) >= fs.size(folder)

    def log(self, spark: SparkSession, upto: int | None = None, snapshot_upto: int | None = None) -> DataFrame | None:
        """Every stored row up to ``upto`` that can still win: the newest snapshot plus later batches.

        With ``snapshot_upto``, newer snapshots are ignored.
        """
        if not Hdfs(spark).exists(self.batches):
            return None
        log = spark.read.parquet(self.batches)
        if upto is not None:
            log = log.where(F.col("batch") <= upto)
        snapshot = self._latest_snapshot(spark, upto if snapshot_upto is None else snapshot_upto)
        if snapshot is not None:
            mark, folder = snapshot
            log = log.where(F.col("batch") > mark).unionByName(
                spark.read.parquet(folder).withColumn("batch", F.lit(mark)), allowMissingColumns=True
            )
        return log

    def _winners(self, log: DataFrame) -> DataFrame:
        return latest_per_key(log, self.keys, self.order + ["batch"])

    def _snapshot(self, spark: SparkSession, batch_id: int) -> None:
        # A batch that is written again may hold other rows than its snapshot of before.
        winners = self._winners(self.log(spark, batch_id, snapshot_upto=batch_id - 1))
        if DELETED in winners.columns:
            winners = winners.where(~F.coalesce(F.col(DELETED), F.lit(False)))
        winners.drop("batch").write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id:012d}", compression=CODEC)

    def read(self, spark: SparkSession, schema: str | None = None, upto: int | None = None) -> DataFrame:
        """The winning row of every live key, over all batches or those up to ``upto``."""
        log = self.log(spark, upto)
        if log is None:
            if schema is None:
                raise FileNotFoundError(self.batches)
            return spark.createDataFrame([], schema)
        winners = self._winners(log)
        if DELETED in winners.columns:
            winners = winners.where(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
        return winners.drop("batch")

    def rows_of(self, spark: SparkSession, keys: DataFrame, schema: str, upto: int | None = None) -> DataFrame:
        """Winning rows of the given keys only (a null key matches the null key group).

        The log is semi-joined to ``keys`` before ranking, so only those keys' rows are shuffled.
        """
        log = self.log(spark, upto)
        if log is None:
            return spark.createDataFrame([], schema)
        wanted = keys.select(*[F.col(k).alias(f"_want_{k}") for k in self.keys]).distinct()
        match = [log[k].eqNullSafe(wanted[f"_want_{k}"]) for k in self.keys]
        winners = self._winners(log.join(wanted, match, "left_semi"))
        if DELETED in winners.columns:
            winners = winners.where(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
        return winners.drop("batch")
