"""Reading input tables and publishing stored tables.

``TableStore`` keeps each published table as a series of immutable versions under
``<root>/<name>/v<micros>-<id>/``. A version becomes visible only when Spark's committer has
written its ``_SUCCESS`` marker, so a reader never sees a half-written table and a failed refresh
leaves the previous version in place. Readers always take the newest committed version.

All paths go through the Hadoop ``FileSystem`` of the session, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

#: Codec of stored tables. Ids and paths use few distinct characters, which Spark's default codec doesn't shrink.
CODEC = "zstd"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


class Hdfs:
    """Small wrapper over the Hadoop FileSystem API of a session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list(self, path: str) -> list[tuple[str, bool, int]]:
        """(full path, is directory, length) of each entry of a folder; empty when it does not exist."""
        if not self.exists(path):
            return []
        return [(str(s.getPath()), bool(s.isDirectory()), int(s.getLen())) for s in self._fs(path).listStatus(self._path(path))]

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files under a folder; 0 when it does not exist."""
        return int(self._fs(path).getContentSummary(self._path(path)).getLength()) if self.exists(path) else 0

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def rename_over(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``, replacing ``dst`` if it exists, in one file-system rename."""
        jvm = self._jvm
        fs_api = jvm.org.apache.hadoop.fs
        context = fs_api.FileContext.getFileContext(self._fs(dst).getUri(), self._conf)
        options = self._gateway.new_array(fs_api.Options.Rename, 1)
        options[0] = fs_api.Options.Rename.OVERWRITE
        context.rename(self._path(src), self._path(dst), options)

    def delete(self, path: str, recursive: bool = True) -> bool:
        return bool(self._fs(path).delete(self._path(path), recursive))

    def create_exclusive(self, path: str, text: str = "") -> bool:
        """Create a file only if it does not exist yet; False when another writer holds it."""
        fs = self._fs(path)
        try:
            out = fs.create(self._path(path), False)
        except Exception:
            return False
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class TableStore:
    """Versioned Parquet tables under one root folder (one root per environment)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Hdfs(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, df: DataFrame, name: str, comment: str | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its folder.

        A ``comment`` describes the table; it is kept in ``<table>/_COMMENT`` beside the versions.
        """
        version = f"{self.table_dir(name)}/v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version, compression=CODEC)
        if comment is not None:
            self.fs.write_text(f"{self.table_dir(name)}/_COMMENT", comment)
        return version

    def comment(self, name: str) -> str | None:
        path = f"{self.table_dir(name)}/_COMMENT"
        return self.fs.read_text(path) if self.fs.exists(path) else None

    def current(self, name: str) -> str | None:
        """Folder of the newest committed version, or None when nothing was published."""
        versions = sorted(
            p for p, is_dir, _ in self.fs.list(self.table_dir(name)) if is_dir and p.rstrip("/").split("/")[-1].startswith("v")
        )
        for path in reversed(versions):
            if self.fs.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    @contextlib.contextmanager
    def lock(self, name: str = "_run.lock") -> Iterator[None]:
        """Hold an exclusive lock file for the duration of a run; a second run of the same root fails."""
        path = f"{self.root}/{name}"
        self.fs.mkdirs(self.root)
        if not self.fs.create_exclusive(path, time.strftime("%Y-%m-%dT%H:%M:%S")):
            raise RuntimeError(f"another run holds {path}; if that run was killed, delete the file")
        try:
            yield
        finally:
            self.fs.delete(path, recursive=False)
