"""The bronze table: raw trips partitioned by string ``year`` and zero-padded ``month``.

Bronze is read under its declared schema, so partition values stay strings
('01', never 1) and every column has its bronze type whatever the files say.
Writes replace whole month partitions (dynamic partition overwrite): a
re-delivered month replaces that month and nothing else, and a month that was
half written when a job died is rewritten whole by the next run.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from tripmart.sources.conform import conform, union_all
from tripmart.sources.landing import ADMITTED, admit, list_landing

# Landing files whose footers are read at the same time.
FOOTER_READERS = 8

#: Status of a file with an admissible name that is not a Parquet file, or not a whole one.
UNREADABLE = "skip_unreadable"

log = logging.getLogger(__name__)


def read_bronze(spark: SparkSession, root: str, year: str | None = None, month: str | None = None) -> DataFrame:
    """Scan bronze under the declared schema; a requested partition prunes directories."""
    df = spark.read.schema(BRONZE_SCHEMA).parquet(root)
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    return df.select(*BRONZE_COLUMNS)


def read_bronze_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan a bronze catalog table; only registered partitions are visible."""
    return spark.table(table).select(*BRONZE_COLUMNS)


def promote(rows: DataFrame, root: str, columns=BRONZE_COLUMNS) -> None:
    """Write bronze rows into their year/month partitions, replacing only those months.

    Ranges of the pickup time split a large month over several tasks and files, whatever
    share of it one task of the scan has read, so what a task sorts stays small.
    """
    (
        rows.select(*columns)
        .repartitionByRange("year", "month", "tpep_pickup_datetime")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )


def create_bronze_table(spark: SparkSession, table: str, root: str) -> None:
    """Declare a catalog table over the bronze folder; its partitions start unregistered."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY (year, month) LOCATION '{root}'"
    )


def register_partitions(spark: SparkSession, table: str, periods) -> list:
    """Make bronze months visible to catalog queries; a known month is left as it is.

    ``periods`` are (year, month) strings; repeats are ignored. Returns the
    periods requested, in order, without repeats.
    """
    seen = []
    for y, m in periods:
        if (y, m) not in seen:
            seen.append((y, m))
    if seen:
        specs = " ".join(f"PARTITION (year='{y}', month='{m}')" for y, m in seen)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
        spark.catalog.refreshTable(table)
    return seen


def partition_count(spark: SparkSession, root: str) -> int:
    """Distinct (year, month) partitions under a bronze folder; 0 if it has none."""
    try:
        df = spark.read.schema(BRONZE_SCHEMA).parquet(root)
    except AnalysisException:
        return 0
    return df.select("year", "month").distinct().count()


def require_partitions(spark: SparkSession, root: str) -> DataFrame:
    """One row (partitions, passed); passed is true when bronze has any partition."""
    n = partition_count(spark, root)
    return spark.createDataFrame([(n, n > 0)], "partitions bigint, passed boolean")


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    table: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Ingest a landing folder into bronze; returns one row per file with its status.

    Files are listed (names and sizes only) and admitted by their keys. Admitted
    files are conformed to the bronze schema and replace exactly their months, one
    after another. New months are registered in ``table``
    when given. Skipped files are logged with their reason; none fails the batch.
    """
    decided = (
        admit(list_landing(spark, landing_dir))
        .select("object_key", "path", "status", "year", "month")
        .collect()
    )
    unreadable = ingest_decided(spark, decided, root, table, quarantine_dir)
    return spark.createDataFrame(
        [
            (r["object_key"], UNREADABLE if r["path"] in unreadable else r["status"], r["year"], r["month"])
            for r in decided
        ],
        "object_key string, status string, year string, month string",
    )


def ingest_decided(
    spark: SparkSession, decided, root: str, table: str | None = None, quarantine_dir: str | None = None
) -> set:
    """Promote the admitted files among ``decided`` rows and register their months in ``table``.

    Rows have ``object_key``, ``path``, ``status``, ``year`` and ``month``. Skipped files are
    logged with their reason. Returns the paths of admitted files that can't be read.
    """
    for r in decided:
        if r["status"] != ADMITTED:
            log.warning("skipped landing file %s: %s", r["object_key"], r["status"])
    files = [(r["path"], r["year"], r["month"]) for r in decided if r["status"] == ADMITTED]
    unreadable = write_admitted(spark, files, root, quarantine_dir) if files else set()
    if table is not None:
        register_partitions(spark, table, [(y, m) for path, y, m in files if path not in unreadable])
    return unreadable


def _schema_or_none(spark: SparkSession, path: str):
    """A file's physical schema from its footer; None if it can't be read."""
    try:
        return spark.read.parquet(path).schema
    except Exception as error:  # whatever is wrong with one file must not stop the others
        log.warning("skipped landing file %s: %s (%s)", path, UNREADABLE, str(error).split("\n")[0][:200])
        return None


def write_admitted(spark: SparkSession, files, root: str, quarantine_dir: str | None = None) -> set:
    """Conform and promote admitted files [(path, year, month)], month by month.

    The files of a month are conformed by their physical schemas (read from their footers)
    and written as that month, which admission took from their names. Each task of the scan
    writes what it reads, without a shuffle or a sort.

    Rows with a count that is not whole go to ``quarantine_dir`` (by default
    the bronze folder's name with ``_quarantine``), partitioned like bronze. Both folders
    end with exactly the delivered rows of each month, also when a month is
    delivered again or has none. Returns the paths of files that can't be read; they are
    logged and leave their month as it was.
    """
    paths = [path for path, _, _ in files]
    # Footer reads are small jobs; a bounded pool runs them side by side.
    with ThreadPoolExecutor(max_workers=min(FOOTER_READERS, max(1, len(paths)))) as pool:
        schemas = dict(zip(paths, pool.map(lambda p: _schema_or_none(spark, p), paths)))
    unreadable = {path for path, schema in schemas.items() if schema is None}
    months: dict = {}
    for path, year, month in dict.fromkeys(files):
        if path not in unreadable:
            months.setdefault((year, month), []).append(path)
    if not months:
        return unreadable
    quarantine_dir = quarantine_dir or f"{root.rstrip('/')}_quarantine"
    quarantined = _months(spark, quarantine_dir)
    for (year, month), paths in sorted(months.items()):
        parts = [conform(_delivered(spark, schemas[path], path), year, month) for path in paths]
        good, bad = (union_all(side) for side in zip(*parts))
        _replace_month(good.select(*BRONZE_COLUMNS), root, year, month)
        if (year, month) in quarantined or not bad.isEmpty():
            _replace_month(bad, quarantine_dir, year, month)
    # Readers find the quarantine also when it holds nothing.
    bad.limit(0).write.mode("append").partitionBy("year", "month").parquet(quarantine_dir)
    return unreadable


def _delivered(spark: SparkSession, schema, path: str) -> DataFrame:
    """A landing file's rows, without a period of their own."""
    raw = spark.read.schema(schema).parquet(path)
    return raw.drop(*[c for c in raw.columns if c.lower() in ("year", "month")])


def _months(spark: SparkSession, root: str) -> set:
    """The (year, month) partitions with rows under ``root``."""
    try:
        stored = spark.read.schema("year string, month string").parquet(root)
    except AnalysisException:
        return set()
    return {tuple(r) for r in stored.distinct().collect()}


def _replace_month(rows: DataFrame, root: str, year: str, month: str) -> None:
    """Make ``rows`` the whole content of one month under ``root``; without any, it ends empty."""
    data = rows.drop("year", "month")
    if data.isEmpty():
        nothing = rows.sparkSession.createDataFrame([], data.schema)
        nothing.write.mode("overwrite").parquet(f"{root.rstrip('/')}/year={year}/month={month}")
        return
    # The period is a constant, so partitioning by it needs no sort.
    (
        data.withColumns({"year": F.lit(year), "month": F.lit(month)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )
