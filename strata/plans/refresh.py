"""The daily refresh: new landed files into raw tables, then refined and summary tables, then checks.

An environment is one root folder; two roots never share data. Under it:

- ``generations/g<micros>/``: raw tables, their ingest state (the record of files taken), and the
  latest version of every key before any rule, kept as a ``KeyedLog``. Each run appends only the
  raw files that the state doesn't hold yet, whatever their rows' arrival times, and the refined
  tables are rebuilt from that state instead of from all history. A full refresh starts a new generation, so it forgets
  every taken file and rereads all files as they are now; the new generation becomes current only
  after it has been fully built.
- ``generations/g<micros>/corrections/``: rows that stand in place of those that the ingest took, or would
  take, from the named files: the present contents of landed files that were overwritten after they had
  been taken, and rows copied from older raw tables, whose files are then never ingested.
- ``releases/r<micros>/``: the refined, summary and check-report tables of one run. Readers use
  the newest release with a commit mark, which is written last, so they change over to all tables
  of a run at once and keep the old ones if a run breaks off. The mark also holds the run's entry in
  the run log, so a run is logged exactly if its tables were published.
- ``_run.lock``: held while a run is active, so only one run per environment proceeds.

A failed check fails the run after its tables and report have been released. To put readers back on
an earlier run's tables, ``roll_back`` adds a release that only refers to them.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import file_name
from strata.plans import checks, sales
from strata.sources.landing import CUSTOMER_SCHEMA, ORDER_SCHEMA, PROVENANCE, READ_OPTIONS, IngestPaths, entity_glob, ingest_csv, raw_schema, read_raw
from strata.sources.logs import KeyedLog
from strata.sources.tables import CODEC, Hdfs, TableStore

ENTITY_SCHEMAS = {"customers": CUSTOMER_SCHEMA, "orders": ORDER_SCHEMA}
LATEST_STATE = {
    "customers": ("customer_id", sales.CUSTOMER_VERSION_ORDER),
    "orders": ("order_id", sales.ORDER_VERSION_ORDER),
}
COMMITTED = "_COMMITTED"


#: Runs whose tables readers can be put back on. The table folders of older releases may be deleted, all else stays.
KEPT_RUNS = 30
RUN_LOG = (
    "run bigint, customer_files bigint, order_files bigint, customer_rows bigint, order_rows bigint, "
    "tables_published bigint, failed_checks string, finished_at timestamp"
)
PUBLISHED = ("silver_customers", "silver_orders", "gold_customer_sales_summary")


class Environment:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Hdfs(spark)

    def _committed(self, kind: str) -> list[str]:
        folders = sorted(p for p, is_dir, _ in self.fs.list(f"{self.root}/{kind}") if is_dir)
        return [p for p in folders if self.fs.exists(f"{p}/{COMMITTED}")]

    def _new(self, kind: str) -> str:
        path = f"{self.root}/{kind}/{kind[0]}{time.time_ns() // 1000:020d}"
        self.fs.mkdirs(path)
        return path

    def commit(self, folder: str, **entry) -> None:
        """Make a generation or release the current one, and keep ``entry`` with it."""
        self.fs.write_text(f"{folder}/{COMMITTED}", json.dumps(entry | {"finished_at": time.time()}))

    def current_generation(self) -> str | None:
        return next(reversed(self._committed("generations")), None)

    def new_generation(self) -> str:
        return self._new("generations")

    def new_release(self) -> TableStore:
        return TableStore(self.spark, self._new("releases"))

    def releases(self) -> list[dict]:
        """The entries of all releases, oldest first; ``tables`` is the folder of the tables that each shows."""
        folders = {p.rstrip("/").rsplit("/", 1)[-1]: p for p in self._committed("releases")}
        entries = {name: json.loads(self.fs.read_text(f"{p}/{COMMITTED}")) for name, p in folders.items()}
        return [entry | {"tables": folders[entry.get("shows", name)]} for name, entry in entries.items()]

    def runs(self) -> list[dict]:
        return [entry for entry in self.releases() if "shows" not in entry]

    def run_log(self) -> DataFrame:
        """One row per completed refresh run: files and rows taken, tables published, failed checks and end."""
        rows = [
            (n, *(r["taken"][e][k] for k in ("files", "rows") for e in ENTITY_SCHEMAS), len(PUBLISHED), ",".join(r["failed"]), datetime.fromtimestamp(r["finished_at"], timezone.utc))
            for n, r in enumerate(self.runs(), 1)
        ]
        return self.spark.createDataFrame(rows, RUN_LOG)

    @property
    def tables(self) -> TableStore:
        """The tables of the newest complete run."""
        releases = self.releases()
        if not releases:
            raise FileNotFoundError(f"no refresh has completed under {self.root}")
        return TableStore(self.spark, releases[-1]["tables"])

    def taken_rows(self, generation: str, entity: str) -> DataFrame:
        """The rows that the ingest took from landed files."""
        paths = IngestPaths.under(generation, entity)
        return read_raw(self.spark, paths, raw_schema(self.spark, paths, ENTITY_SCHEMAS[entity]))

    def raw(self, generation: str, entity: str) -> DataFrame:
        """All raw rows, those of corrected files as they were corrected last."""
        return self._corrected(generation, entity, self.taken_rows(generation, entity))

    def replaced_files(self, generation: str, entity: str) -> DataFrame:
        """``_file, copied``: names of files whose rows were corrected, or copied from other raw tables."""
        folders = [f"{p}/files" for p in self._corrections(generation, entity)]
        schema = "_file string, copied boolean"
        files = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        return files.groupBy("_file").agg(F.coalesce(F.max("copied"), F.lit(False)).alias("copied"))

    def raw_files(self) -> DataFrame:
        """``file_name, copied, row_count`` for each file with rows in the raw tables of either entity."""
        generation, found = self.current_generation(), []
        for entity in ENTITY_SCHEMAS:
            rows = self.raw(generation, entity).groupBy(file_name("_source_file").alias("_file")).agg(F.count("*").alias("row_count"))
            found.append(rows.join(self.replaced_files(generation, entity), "_file", "left"))
        return found[0].union(found[1]).select(F.col("_file").alias("file_name"), F.coalesce("copied", F.lit(False)).alias("copied"), "row_count")

    def _corrections(self, generation: str, entity: str) -> list[str]:
        folder = f"{generation}/corrections/{entity}"
        return sorted(p for p, is_dir, _ in self.fs.list(folder) if is_dir and self.fs.exists(f"{p}/files/_SUCCESS"))

    def _corrected(self, generation: str, entity: str, taken: DataFrame) -> DataFrame:
        for folder in self._corrections(generation, entity):
            files = self.spark.read.parquet(f"{folder}/files").select("_file")
            kept = taken.withColumn("_file", file_name("_source_file")).join(files, "_file", "left_anti").drop("_file")
            taken = kept.unionByName(self.spark.read.schema(taken.schema).parquet(f"{folder}/rows"))
        return taken

    def replace_files(self, generation: str, entity: str, files: DataFrame, rows: DataFrame, copied: bool = False) -> None:
        """Let ``rows`` (with provenance) stand for everything taken from the files named in ``files._file``.

        With ``copied``, the ingest never takes those files.
        """
        folder = f"{generation}/corrections/{entity}/{len(self._corrections(generation, entity)):06d}-{time.time_ns()}"
        known = raw_schema(self.spark, IngestPaths.under(generation, entity), ENTITY_SCHEMAS[entity]).fieldNames()
        rows.select(*[c for c in known if c in rows.columns], *PROVENANCE).write.parquet(f"{folder}/rows", compression=CODEC)
        files.select("_file", F.lit(copied).alias("copied")).write.parquet(f"{folder}/files")

    def correct_files(self, generation: str, entity: str, landing_dir: str) -> int:
        """Replace the raw rows of landed files whose contents are no longer what was taken; returns their number.

        Contents are compared by the number and hashes of their rows, empty text like null. The new
        rows keep the path and the earliest arrival time of the old ones, so that a version from a
        later run still wins. Run it after an ingest: a landed file without raw rows was taken empty.
        """
        schema, taken = ENTITY_SCHEMAS[entity], self.raw(generation, entity)
        if not any(p.rsplit("/", 1)[-1].startswith(f"{entity}_") for p, _, _ in self.fs.list(landing_dir)):
            return 0
        landed = self.spark.read.schema(schema).options(**READ_OPTIONS).csv(entity_glob(landing_dir, entity))
        landed = landed.select("*", F.col("_metadata.file_path").alias("_source_file"))
        values = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in schema.fieldNames()]).cast("decimal(20,0)")
        content = (F.sum("rows").alias("rows"), F.sum("hashes").alias("hashes"))
        before, after = self._contents(taken, values, "_ingested_at"), self._contents(landed, values)
        before = before.groupBy("_file").agg(*content, F.min(F.struct("_ingested_at", "_source_file")).alias("first"))
        after = after.groupBy("_file").agg(F.struct(*content).alias("now"))
        changed = after.join(before, "_file", "full").where(~F.col("now").eqNullSafe(F.struct("rows", "hashes")))
        here = self.spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p, _, _ in self.fs.list(landing_dir)], "_file string")
        changed = changed.join(here, "_file", "left_semi").select("_file", "first").checkpoint()
        names = [r["_file"] for r in changed.select("_file").collect()]
        if names:
            # The filter on names lets Spark skip all other files.
            rows = landed.where(F.col("_metadata.file_name").isin(names)).withColumn("_file", file_name("_source_file")).join(F.broadcast(changed), "_file")
            stamp = F.coalesce("first._ingested_at", F.current_timestamp())
            rows = rows.select(*schema.fieldNames(), F.coalesce("first._source_file", "_source_file").alias("_source_file"), stamp.alias("_ingested_at"))
            self.replace_files(generation, entity, changed, rows)
        return len(names)

    def _contents(self, rows: DataFrame, values: Column, *columns: str) -> DataFrame:
        """Number and hash sum of the rows of each path (and ``columns``), with the file name.

        Only these few sums are then merged by name, so no rows need sorting for the earliest arrival.
        """
        sums = rows.groupBy("_source_file", *columns).agg(F.count("*").alias("rows"), F.sum(values).alias("hashes"))
        return sums.withColumn("_file", file_name("_source_file"))

    def latest_state(self, generation: str, entity: str) -> KeyedLog:
        """The latest-version state; it begins anew with every correction, since a replaced row may have won."""
        key, order = LATEST_STATE[entity]
        corrections = len(self._corrections(generation, entity))
        return KeyedLog(f"{generation}/_state/latest_{entity}_{corrections}", [key], order, compact_every=30)

    def _unseen(self, raw: DataFrame, records: list[str]) -> list[str]:
        """Data files of ``raw`` that no record (a text file of names) has yet."""
        known = {r.value for r in self.spark.read.text(records).collect()} if records else set()
        return sorted(set(raw.inputFiles()) - known)

    def count_taken(self, generation: str, entity: str, release: str) -> dict[str, int]:
        """Landed files and rows that no earlier run has counted; ``release`` records them as counted by this one."""
        raw = self.taken_rows(generation, entity)
        records = [f"{p}/counted/{entity}" for p in self._committed("releases")]
        names = self._unseen(raw, [p for p in records if self.fs.exists(p)])
        rows = self.spark.read.schema(raw.schema).parquet(*names) if names else raw.where("false")
        self.fs.write_text(f"{release}/counted/{entity}", "\n".join(names))
        return rows.agg(F.count_distinct("_source_file").alias("files"), F.count("*").alias("rows")).first().asDict()

    def merge_new_rows(self, generation: str, entity: str) -> DataFrame:
        """Append the raw files not yet in the latest-version state, then return the state's winners.

        The names of merged files are recorded after their rows are stored; a run that breaks off in
        between is followed by one that writes the same batch again.
        """
        state, raw = self.latest_state(generation, entity), self.raw(generation, entity)
        columns = sales.CUSTOMER_COLUMNS if entity == "customers" else sales.ORDER_COLUMNS
        record = f"{state.path}/merged"
        entries = [p for p, is_dir, _ in self.fs.list(record) if not is_dir]
        names = self._unseen(self.taken_rows(generation, entity), entries)
        if self._corrections(generation, entity) and not entries:
            new_rows = raw
        else:
            new_rows = self.spark.read.schema(raw.schema).parquet(*names) if names else raw.where("false")
        state.append(new_rows.select(*columns), len(entries))
        self.fs.write_text(f"{record}/{len(entries):012d}", "\n".join(names))
        return state.read(self.spark)


def roll_back(spark: SparkSession, root: str, run: int, kept_runs: int = KEPT_RUNS) -> None:
    """Put readers back on the tables that an earlier refresh run published, all at once.

    ``run`` is its number in the run log. Raw tables and the record of taken files stay, so the next
    refresh publishes everything again. A run that isn't among the last ``kept_runs``, or whose tables
    are gone, is refused, and readers stay where they are.
    """
    env = Environment(spark, root)
    with TableStore(spark, env.root).lock():
        runs = env.runs()
        if not max(1, len(runs) - kept_runs + 1) <= run <= len(runs):
            raise ValueError(f"the tables of run {run} are not kept: there are {len(runs)} runs, of which the last {kept_runs} are")
        target = runs[run - 1]["tables"]
        if any(TableStore(spark, target).current(name) is None for name in PUBLISHED):
            raise ValueError(f"the tables of run {run} have been deleted")
        if env.tables.root != target:
            env.commit(env.new_release().root, shows=target.rstrip("/").rsplit("/", 1)[-1])


def refresh(
    spark: SparkSession,
    root: str,
    landing_dir: str,
    full_refresh: bool = False,
    run_time: datetime | None = None,
    fail_on_check: bool = True,
    corrections: bool = False,
    changed_columns: bool = False,
) -> DataFrame:
    """Run one refresh of an environment and return its stored check report.

    With ``corrections``, taken files that were overwritten since are read again: exactly their rows are
    replaced. That compares all landed files with the raw tables, so it isn't part of every run, and needs
    files with the original header. With ``changed_columns``, new files may have reordered or further columns.
    ``run_time`` stamps every row taken by this run; versions of a key rank by it.
    """
    env = Environment(spark, root)
    stamp = run_time or datetime.now(timezone.utc)
    with TableStore(spark, env.root).lock():
        current = None if full_refresh else env.current_generation()
        generation = current or env.new_generation()
        release = env.new_release()
        for entity, schema in ENTITY_SCHEMAS.items():
            copied = [r["_file"] for r in env.replaced_files(generation, entity).where("copied").collect()]
            ingest_csv(spark, landing_dir, entity, schema, IngestPaths.under(generation, entity), stamp, skip=copied, changed_columns=changed_columns)
            if corrections:
                env.correct_files(generation, entity, landing_dir)
        taken = {entity: env.count_taken(generation, entity, release.root) for entity in ENTITY_SCHEMAS}
        raw_c, raw_o = env.raw(generation, "customers"), env.raw(generation, "orders")
        latest_c, latest_o = env.merge_new_rows(generation, "customers"), env.merge_new_rows(generation, "orders")
        layers = checks.publish_layers(release, latest_c, latest_o, already_latest=True)
        report = checks.validation_report(raw_c, raw_o, layers["customers"], layers["orders"], layers["summary"])
        release.publish(report, "check_report")
        if generation != current:
            env.commit(generation)
        stored = release.read("check_report")
        failed = sorted(r.name for r in stored.collect() if not r.passed)
        env.commit(release.root, taken=taken, failed=failed)
    if fail_on_check:
        checks.raise_on_failure(stored)
    return stored
