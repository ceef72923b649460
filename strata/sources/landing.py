"""Landing folder: CSV deliveries in, raw tables out, and dated CSV files written back.

A landing folder holds ``<entity>_<yyyyMMdd>[suffix].csv`` files of several entities. Ingest reads
one entity's files with Structured Streaming: the file source's checkpoint is the durable record of
files already taken, ``availableNow`` takes everything new and stops, and the Parquet sink's commit
log makes each file land exactly once even when a run is killed mid-write (readers of the sink
folder only see committed files). Every row gets its source path and the run's arrival time.
"""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import batch_date, file_name
from strata.sources.tables import CODEC, Hdfs, fresh_dir

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("customer_id", "name", "email", "segment")]
)
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
)

# Reading keeps values as delivered: no trimming; an empty field is null; any value that does not
# parse under the schema, and any header that differs from the schema, fails the run.
READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Writing keeps outer spaces (Spark trims them by default) and writes null and "" as empty fields.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

PROVENANCE = ("_source_file", "_ingested_at")

# Column that keeps the raw line of a row that did not parse, when ingest runs in PERMISSIVE mode.
CORRUPT_RECORD = "_corrupt_record"

TYPE_NAMES = {
    T.IntegerType: "integer",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.DecimalType: "double",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp",
    T.BooleanType: "boolean",
    T.StringType: "string",
}


def entity_glob(landing_dir: str, entity: str) -> str:
    return f"{landing_dir.rstrip('/')}/{entity}_*.csv"


@dataclass(frozen=True)
class IngestPaths:
    """Where one entity's raw table and its stream state live."""

    table: str
    checkpoint: str
    schema_file: str

    @classmethod
    def under(cls, root: str, entity: str) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/raw/{entity}", f"{root}/_state/ingest_{entity}", f"{root}/_state/schema_{entity}.json")


def _type_name(t: T.DataType) -> str:
    for cls, name in TYPE_NAMES.items():
        if isinstance(t, cls):
            return name
    return "string"


def infer_csv_schema(spark: SparkSession, landing_dir: str, entity: str) -> T.StructType:
    """Column names from the header and the narrowest type parsing every non-empty value of all files."""
    return (
        spark.read.options(header="true", inferSchema="true", preferDate="true", dateFormat="yyyy-MM-dd", samplingRatio="1.0")
        .csv(entity_glob(landing_dir, entity))
        .schema
    )


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: 1-based position, name and type name."""
    rows = [(i + 1, f.name, _type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, type string")


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    Hdfs(spark).write_text(path, schema.json())


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(Hdfs(spark).read_text(path)))


def stored_schema(spark: SparkSession, landing_dir: str, entity: str, paths: IngestPaths) -> T.StructType:
    """The schema kept beside the ingest state; on the first run it is inferred from the files and stored.

    Later runs reuse it, so a value that stops parsing, or a changed header, fails the run instead of
    silently changing a column's type.
    """
    if Hdfs(spark).exists(paths.schema_file):
        return load_schema(spark, paths.schema_file)
    schema = infer_csv_schema(spark, landing_dir, entity)
    save_schema(spark, schema, paths.schema_file)
    return schema


def raw_schema(spark: SparkSession, paths: IngestPaths, schema: T.StructType) -> T.StructType:
    """The columns of the stored raw table: ``schema``, or what later headers have widened it to."""
    return load_schema(spark, paths.schema_file) if Hdfs(spark).exists(paths.schema_file) else schema


def first_lines(lines: DataFrame) -> DataFrame:
    """``_path, _h._row, _h.value``: the first line of each text file (``_path, _block, _row, value``).

    Rows of a split are read in order, so the smallest row id of the split at byte 0 is the first line.
    """
    return lines.where(F.col("_block") == 0).groupBy("_path").agg(F.min(F.struct("_row", "value")).alias("_h"))


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files with their path, the start of their split and a row id."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )


def new_headers(spark: SparkSession, landing_dir: str, entity: str, paths: IngestPaths, schema: T.StructType) -> dict[str, str]:
    """The header line of each landed file that has no rows in the raw table yet, by file name."""
    taken = read_raw(spark, paths, schema).select(file_name("_source_file").alias("name")).distinct()
    known = {r.name for r in taken.collect()}
    landed = {p: p.rsplit("/", 1)[-1] for p, is_dir, size in Hdfs(spark).list(landing_dir) if not is_dir and size}
    new = [p for p, name in landed.items() if name.startswith(f"{entity}_") and name.endswith(".csv") and name not in known]
    if not new:
        return {}
    return {r.name: r.value for r in first_lines(text_lines(spark, new)).select(file_name("_path").alias("name"), "_h.value").collect()}


def header_columns(header: str) -> list[str]:
    return next(csv.reader([header]))


def widened(stored: T.StructType, required: list[str], headers: dict[str, str]) -> T.StructType:
    """``stored`` with the columns that only the headers have, as text.

    A header is refused if it lacks a required column, repeats a name in any case, or uses that of a
    provenance column.
    """
    fields = list(stored.fields)
    for name, header in sorted(headers.items()):
        columns = header_columns(header)
        if missing := [c for c in required if c not in columns]:
            raise ValueError(f"{name} lacks the columns {missing}")
        fields += [T.StructField(c, T.StringType()) for c in columns if c not in [f.name for f in fields]]
        every = [c.lower() for c in (*columns, *PROVENANCE)]
        if "" in every or len(set(every)) < len(every) or len({f.name.lower() for f in fields}) < len(fields):
            raise ValueError(f"{name} has an empty, repeated or reserved column name: {header}")
    return T.StructType(fields)


def by_header(lines: DataFrame, headers: dict[str, str], schema: T.StructType) -> DataFrame:
    """Lines of CSV files (``value, _source_file``) as columns of ``schema``, by the names in each file's header.

    Values are parsed as ``READ_OPTIONS`` say, so one that doesn't fit its type fails the job.
    """
    known = F.broadcast(lines.sparkSession.createDataFrame(list(headers.items()), "_file string, _header string"))
    late = F.raise_error(F.concat(F.lit("landed while headers were read, so run again: "), "_source_file"))
    rows = lines.withColumn("_file", file_name("_source_file")).join(known, "_file", "left")
    rows = rows.withColumn("_header", F.coalesce("_header", late.cast("string"))).where((F.trim("value") != "") & (F.col("value") != F.col("_header")))
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    values = {c: [F.lit(None).cast(t)] for c, t in types.items()}
    for k, header in enumerate(sorted(set(headers.values()))):
        columns = header_columns(header)
        ddl = ", ".join(f"`{c.replace('`', '``')}` {types[c]}" for c in columns)
        rows = rows.withColumn(f"_row{k}", F.when(F.col("_header") == header, F.from_csv("value", ddl, READ_OPTIONS)))
        for c in columns:
            values[c].append(F.col(f"_row{k}").getField(c))
    return rows.select(*[F.coalesce(*v).alias(c) for c, v in values.items()], "_source_file")


#: By default the file source skips files a week older than the newest; deliveries of any age count.
MAX_FILE_AGE = "36500d"


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    entity: str,
    schema: T.StructType,
    paths: IngestPaths,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
    mode: str = "FAILFAST",
    skip: Sequence[str] = (),
    headers: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a run that appends every not-yet-taken ``<entity>_*.csv`` file to the raw table, then stops.

    ``mode="FAILFAST"`` (the default) fails the run on a value that does not parse. With
    ``mode="PERMISSIVE"`` such a row lands with null fields and its raw line in ``_corrupt_record``,
    for a quality rule to drop or count; a changed header still fails the run.

    Files named in ``skip`` count as taken without giving rows. With ``headers`` (header lines by
    file name) columns are matched by name instead.
    """
    stamp = run_time or datetime.now(timezone.utc)
    columns = schema.fieldNames()
    if mode == "PERMISSIVE":
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_RECORD, T.StringType())])
        columns = columns + [CORRUPT_RECORD]
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if headers is None:
        reader = reader.format("csv").schema(schema).options(**READ_OPTIONS).option("mode", mode).option("columnNameOfCorruptRecord", CORRUPT_RECORD)
    else:
        reader = reader.format("text")
    rows = reader.load(entity_glob(landing_dir, entity))
    if skip:
        rows = rows.where(~F.col("_metadata.file_name").isin(*skip))
    rows = rows.select("*", F.col("_metadata.file_path").alias("_source_file"))
    if headers is not None:
        rows = by_header(rows, headers, schema)
    rows = rows.select(*columns, "_source_file", F.lit(stamp).cast("timestamp").alias("_ingested_at"))
    return (
        rows.writeStream.format("parquet")
        .option("compression", CODEC)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .queryName(f"ingest_{entity}_{abs(hash(paths.checkpoint)) % 10**8}")
        .start(paths.table)
    )


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    entity: str,
    schema: T.StructType,
    paths: IngestPaths,
    run_time: datetime | None = None,
    mode: str = "FAILFAST",
    skip: Sequence[str] = (),
    changed_columns: bool = False,
) -> None:
    """Run one incremental ingest to completion; raises when the stream fails (bad header or value).

    With ``changed_columns``, files may have their columns in any order, and further ones, which the raw
    table gets as text (null in files without them). The widened schema is stored before the rows are.
    """
    headers = None
    if changed_columns:
        if mode != "FAILFAST":
            raise ValueError("changed columns are only taken in FAILFAST mode")
        stored = raw_schema(spark, paths, schema)
        headers = {name: h for name, h in new_headers(spark, landing_dir, entity, paths, stored).items() if name not in skip}
        if not headers:
            return
        schema = widened(stored, schema.fieldNames(), headers)
        if schema != stored:
            save_schema(spark, schema, paths.schema_file)
    query = ingest_stream(spark, landing_dir, entity, schema, paths, run_time, mode=mode, skip=skip, headers=headers)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest of {entity} failed: {query.exception()}")


def read_raw(spark: SparkSession, paths: IngestPaths, schema: T.StructType, permissive: bool = False) -> DataFrame:
    """The raw table as committed by the sink (files of interrupted runs are not visible)."""
    extra = [T.StructField(CORRUPT_RECORD, T.StringType())] if permissive else []
    provenance = [T.StructField("_source_file", T.StringType()), T.StructField("_ingested_at", T.TimestampType())]
    full = T.StructType(list(schema.fields) + extra + provenance)
    if not Hdfs(spark).exists(f"{paths.table}/_spark_metadata"):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(paths.table)


def file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every non-empty file of the folder: name, size in bytes and data rows (lines minus the header)."""
    lines = spark.read.text(landing_dir.rstrip("/"))
    return (
        lines.groupBy(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("size_bytes"))
        .agg((F.count(F.lit(1)) - 1).alias("data_rows"))
        .select("file_name", F.col("size_bytes").cast("bigint").alias("size_bytes"), F.col("data_rows").cast("bigint").alias("data_rows"))
        .orderBy("file_name")
    )


def delivery_preview(raw: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The ``n`` smallest rows of each source file under ``columns`` ascending, nulls first, ranked 1 to ``n``.

    The rank filter plans as a per-partition top-n before the shuffle, so a large file sends at most
    ``n`` rows per map task.
    """
    order = Window.partitionBy("_source_file").orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    ranked = raw.select("_source_file", *columns).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("_source_file", F.col("rank").cast("int").alias("rank"), *columns)


def export_dated_csv(
    df: DataFrame,
    landing_dir: str,
    entity: str,
    date_column: str,
    columns: list[str],
    parts_per_day: int | None = None,
    rows_per_part: int = 1_000_000,
) -> int:
    """Write each date's rows as ``<entity>_<yyyyMMdd>_<p>of<k>.csv`` files in ``landing_dir``.

    A date gets one part for every ``rows_per_part`` rows, or always ``parts_per_day``. Its rows are spread
    over the parts by a hash of the row, so a large day is written by many tasks. Writing a date again
    replaces all of its files (missing and former parts are written header-only) and never leaves stale
    rows behind. Files are first written to a staging folder of this run and then renamed into place.
    Rows without a date belong to no file; their number is returned.
    """
    spark = df.sparkSession
    fs = Hdfs(spark)
    staging = fresh_dir(spark, f"staging_{entity}")
    day_of_row = F.date_format(date_column, "yyyyMMdd").alias("_day")
    # One row per date, as few as the folders that are listed below.
    sizes = {r["_day"]: r["count"] for r in df.groupBy(day_of_row).count().collect()}
    undated = sizes.pop(None, 0)
    parts = {day: parts_per_day or -(-rows // rows_per_part) for day, rows in sizes.items()}
    of_day = F.broadcast(spark.createDataFrame(list(parts.items()), "_day string, _parts int"))
    staged = df.select(day_of_row, *columns).join(of_day, "_day")
    staged = staged.select("_day", F.pmod(F.xxhash64(*columns), "_parts").alias("_part"), *columns)
    (
        staged.repartition("_day", "_part")
        .write.partitionBy("_day", "_part")
        .options(**WRITE_OPTIONS)
        .mode("errorifexists")
        .csv(staging)
    )
    header = ",".join(columns) + "\n"
    fs.mkdirs(landing_dir)
    existing = {p.rstrip("/").split("/")[-1] for p, is_dir, _ in fs.list(landing_dir) if not is_dir}
    for day_dir, is_dir, _ in fs.list(staging):
        if not is_dir or "_day=" not in day_dir:
            continue
        day = day_dir.rstrip("/").split("_day=")[-1]
        present = {}
        for part_dir, part_is_dir, _ in fs.list(day_dir):
            if part_is_dir and "_part=" in part_dir:
                files = [p for p, d, size in fs.list(part_dir) if not d and p.endswith(".csv")]
                present[int(part_dir.rstrip("/").split("_part=")[-1])] = files
        names = [f"{entity}_{day}_{p}of{parts[day]}.csv" for p in range(parts[day])]
        for p, name in enumerate(names):
            target = f"{landing_dir.rstrip('/')}/{name}"
            files = present.get(p, [])
            if len(files) == 1:
                fs.rename_over(files[0], target)
            else:
                # No rows hashed to this part: an empty part keeps the date's file set complete.
                fs.write_text(target, header)
        # Parts of an earlier write of this date with another part count are emptied, not deleted.
        for name in sorted(existing):
            if re.fullmatch(rf"{re.escape(entity)}_{day}_\d+of\d+\.csv", name) and name not in names:
                fs.write_text(f"{landing_dir.rstrip('/')}/{name}", header)
    fs.delete(staging)
    return undated


def header_drift(spark: SparkSession, landing_dir: str, entity: str, schema: T.StructType) -> DataFrame:
    """Per file of an entity: its header against the schema's, and data lines whose fields do not parse.

    Fields are split on commas, as the files are written without quoting.
    """
    expected = ",".join(schema.fieldNames())
    lines = text_lines(spark, entity_glob(landing_dir, entity))
    headers = first_lines(lines)
    body = lines.join(headers.select("_path", F.col("_h._row").alias("_header_row")), "_path", "left").where(
        F.col("_row") != F.col("_header_row")
    )
    fields = F.split(F.col("value"), ",", -1)
    checks = [F.size(fields) == len(schema.fields)]
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        parsed = F.to_date(raw, "yyyy-MM-dd") if isinstance(field.dataType, T.DateType) else raw.try_cast(field.dataType)
        checks.append((raw == "") | parsed.isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & F.coalesce(c, F.lit(False))
    bad = body.groupBy("_path").agg(F.count(F.lit(1)).alias("data_rows"), F.count_if(~ok).alias("bad_rows"))
    return headers.join(bad, "_path", "left").select(
        file_name("_path").alias("file_name"),
        F.lit(expected).alias("expected_header"),
        F.col("_h.value").alias("actual_header"),
        (F.col("_h.value") == F.lit(expected)).alias("header_matches"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
        ((F.col("_h.value") != F.lit(expected)) | (F.coalesce("bad_rows", F.lit(0)) > 0)).alias("drifted"),
    )


def landed_dates(landing_dir: str, spark: SparkSession, entity: str) -> DataFrame:
    """Files per batch date of one entity and their data lines, read back from the folder."""
    manifest = file_manifest(spark, landing_dir).where(F.col("file_name").startswith(f"{entity}_"))
    return manifest.groupBy(batch_date("file_name").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_rows").cast("bigint").alias("rows")
    )
