"""The incremental trip fact on plain Parquet.

The fact lives in a folder partitioned by pickup month (a ``pickup_month``
folder column, ``yyyy-MM``, that readers do not see), with rows sorted by
``pickup_date`` inside each file so Parquet row-group statistics still skip
dates. A trip's key includes its pickup time, so a row never moves between
month partitions, and a merge only rewrites the months it touches. Months
match the load cadence: a monthly load or backfill touches one partition.

Loads:

* **build**: the first run writes the whole fact.
* **incremental**: later runs keep only clean trips picked up strictly after the
  high-water mark (the fact's latest ``pickup_at``). No such trip can share a key
  with a stored one, so the rows are appended. Trips at or before the mark
  (late data, corrections, months loaded out of order) are not loaded.
* **upsert**: a batch replaces stored rows with the same key and inserts the
  rest; the touched date partitions are merged into a staging folder and then
  overwritten dynamically, so the fact is never read and overwritten at once.
* **month replacement**: a month delivered again, or for the first time in whatever
  order, becomes the whole content of its partition, so withdrawn trips vanish.

A small load log in ``_load_log`` (ignored by readers because of its leading
underscore) records each load's mark and the fact's declared columns before
data is written, and a commit record afterwards. A load that died midway leaves
a started record without a commit; the next load re-runs from that recorded
mark as a merge, which rewrites the partly written partitions whole. So a crash
neither loses rows behind an advanced mark nor doubles them. An upsert that died
while its partitions were swapped is finished from its complete staging folder,
which its record names. The declared
columns let a newer model add columns: stored files lacking one read it as NULL.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tripmart.functions.timeparts import zoneless
from tripmart.operators.cleaning import fact_rows
from tripmart.sources.inputs import period_filter

LOG_DIR = "_load_log"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("mark", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("high_water", T.StringType()),
        T.StructField("months", T.StringType()),
        T.StructField("staging", T.StringType()),
    ]
)
MARK_TEXT = "%Y-%m-%d %H:%M:%S.%f"
PARTITION_COLUMN = "pickup_month"
#: Half of a stored trip is its key, hexadecimal text that this codec halves and the default one doesn't.
CODEC = "zstd"


def pickup_month(c="pickup_date"):
    """The fact's partition value: the pickup's month as ``yyyy-MM``."""
    return F.date_format(F.col(c), "yyyy-MM")


def conform_columns(df: DataFrame, columns) -> DataFrame:
    """``df`` with exactly ``columns`` [(name, type)] in order; absent ones are typed NULLs."""
    have = set(df.columns)
    return df.select(*[F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in columns])


def append_new_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows and a newer model's rows in one frame; columns only ever get added.

    The stored columns keep their order and come first, new model columns
    follow; stored rows read a new column as NULL, and a stored column the new
    model lacks stays, NULL for the new rows.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in old.schema.fields]
    names = {n for n, _ in columns}
    columns += [(f.name, f.dataType.simpleString()) for f in new.schema.fields if f.name not in names]
    return conform_columns(old, columns).unionByName(conform_columns(new, columns))


def _text(ts):
    return ts.strftime(MARK_TEXT) if isinstance(ts, dt.datetime) else ts


def _time(text):
    return dt.datetime.strptime(text, MARK_TEXT) if text else None


class DuplicateKeyError(ValueError):
    """A batch carries a trip key more than once; nothing was written."""


class FactStore:
    """The fact table at ``path`` with its load log."""

    def __init__(self, spark: SparkSession, path: str, key: str = "trip_key", partition_col: str = PARTITION_COLUMN):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.partition_col = partition_col
        self.log_path = f"{self.path}/{LOG_DIR}"
        self._cached_log = None
        self._last_months = None

    # ----- load log -------------------------------------------------------
    def _log(self) -> list:
        if self._cached_log is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
            except AnalysisException:
                rows = []
            self._cached_log = sorted(rows, key=lambda r: r["seq"])
        return self._cached_log

    def _append_log(self, run_id: str, action: str, status: str, mark, columns, high_water=None, months=None, staging=None) -> None:
        row = (
            run_id,
            time.time_ns(),
            action,
            status,
            _text(mark),
            json.dumps(columns),
            _text(high_water),
            None if months is None else json.dumps(sorted(months)),
            staging,
        )
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        self._cached_log = None

    def declared_columns(self):
        """[(name, type)] of the last committed load, or None when nothing is committed."""
        committed = [r for r in self._log() if r["status"] == "committed"]
        if not committed:
            return None
        return [tuple(c) for c in json.loads(committed[-1]["columns"])]

    def _unfinished(self) -> list:
        log = self._log()
        done = {r["run_id"] for r in log if r["status"] == "committed"}
        return [r for r in log if r["status"] == "started" and r["run_id"] not in done]

    def pending(self):
        """The unfinished load to replay, if a load died midway.

        When several died (a replay can die too), the one with the earliest
        mark is returned: replaying from it covers every later one.
        """
        started = self._unfinished()
        if not started:
            return None
        return min(started, key=lambda r: (r["mark"] is not None, r["mark"] or ""))

    def resolve(self, pending) -> None:
        """Record that every load which died midway is covered by a finished replay.

        The replay may have rewritten partitions the dead loads touched, so the
        mark is taken from the data once and recorded again.
        """
        self._cached_log = None
        high = self.scan_mark()
        for r in self._unfinished():
            self._append_log(r["run_id"], "recovered", "committed", pending["mark"],
                             json.loads(pending["columns"]), high)

    # ----- reading --------------------------------------------------------
    def exists(self) -> bool:
        return self.declared_columns() is not None or self.pending() is not None

    def _schema(self):
        cols = self.declared_columns()
        if cols is None:
            p = self.pending()
            cols = [tuple(c) for c in json.loads(p["columns"])] if p else None
        if cols is None:
            return None
        return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in cols])

    def _read_partitioned(self) -> DataFrame:
        """The stored rows with the partition column, for pruning by month."""
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"no fact has been loaded at {self.path}")
        full = T.StructType(schema.fields + [T.StructField(self.partition_col, T.StringType(), True)])
        try:
            return self.spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def read(self) -> DataFrame:
        """The stored fact in its declared column order."""
        return self._read_partitioned().select(*self._schema().fieldNames())

    def mark(self):
        """The high-water mark: the latest stored ``pickup_at``; None for no or an empty fact.

        Each load records the fact's latest pickup after it in its commit record
        (observed while writing), so the mark is read from the log. Without such
        a record the fact is scanned: the latest date partition is found first,
        so only it is read for the time.
        """
        if not self.exists():
            return None
        log = self._log()
        if log and log[-1]["status"] == "committed" and self.pending() is None:
            if log[-1]["high_water"] is not None:
                return _time(log[-1]["high_water"])
        return self.scan_mark()

    def touched_months(self):
        """Months the last load wrote, or None when unknown (test everything then)."""
        log = self._log()
        if not log or log[-1]["status"] != "committed" or log[-1]["action"] == "recovered":
            return None
        months = log[-1]["months"]
        return None if months is None else json.loads(months)

    def month_loads(self) -> dict:
        """Each month that was ever written -> the number of the last load that wrote it."""
        loads: dict = {}
        stored = None
        for r in self._log():
            if r["status"] != "committed":
                continue
            if r["months"] is None:  # an older or recovered load: it may have written any month
                if stored is None:
                    stored = [m[0] for m in self._read_partitioned().select(self.partition_col).distinct().collect()]
                months = stored
            else:
                months = json.loads(r["months"])
            loads.update(dict.fromkeys(months, r["seq"]))
        return loads

    def read_months(self, months, with_month: bool = False) -> DataFrame:
        """The stored fact restricted to some pickup months (partition pruning).

        ``with_month`` keeps the partition column at the end.
        """
        rows = self._read_partitioned().where(F.col(self.partition_col).isin(list(months)))
        return rows.select(*self._schema().fieldNames(), *([self.partition_col] if with_month else []))

    def scan_mark(self):
        """The latest stored ``pickup_at``, computed from the data.

        The latest month partition is found first, so only it is scanned for the time.
        """
        fact = self._read_partitioned()
        last = fact.agg(F.max(self.partition_col)).first()[0]
        if last is None:
            return None
        return fact.where(F.col(self.partition_col) == F.lit(last)).agg(F.max("pickup_at")).first()[0]

    # ----- writing --------------------------------------------------------
    def _columns_after(self, batch: DataFrame):
        """Stored declared columns, then any new column of the batch (additive evolution)."""
        old = self.declared_columns() or []
        names = {n for n, _ in old}
        new = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields if f.name not in names]
        return old + new

    def _conform(self, batch: DataFrame, columns) -> DataFrame:
        return conform_columns(batch, columns)

    def _write(self, df: DataFrame, mode: str, month: str | None = None):
        """Write rows into the fact; returns the latest ``pickup_at`` among them.

        They are written where they lie: clean trips come in ranges of their pickup time, so
        each task writes few months. With ``month``, they are staged rows that become that whole
        month: it is a constant then, so they are copied in order without a sort.
        """
        seen = Observation(f"fact_write_{uuid.uuid4().hex[:8]}")
        if self.partition_col not in df.columns:
            df = df.withColumn(self.partition_col, pickup_month())
        # A maximum and a set stay right even if a re-run stage reports twice.
        df = df.observe(
            seen, F.max("pickup_at").alias("latest"), F.collect_set(self.partition_col).alias("months")
        )
        if month is None:
            df = df.sortWithinPartitions(self.partition_col, "pickup_date")
        else:
            df = df.withColumn(self.partition_col, F.lit(month))
        writer = df.write.mode(mode).option("compression", CODEC).partitionBy(self.partition_col)
        if month is not None:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path)
        try:
            metrics = seen.get
            self._last_months = list(metrics.get("months") or [])
            return True, metrics.get("latest")
        except Exception:
            # No metrics when the optimizer replaced an empty batch by an empty
            # relation: the latest pickup and months are then unknown, never guessed.
            self._last_months = None
            return False, None

    def _high_water_after(self, written, before):
        """The fact's latest pickup after a load, or None when it is not known for sure.

        ``written`` is (observed, latest pickup among the written rows). Merged
        rows keep their keys and so their pickup times, so a load can only raise
        the mark. Without an observation or an earlier record, None makes
        ``mark()`` read the data instead.
        """
        observed, latest = written
        if not observed:
            return None
        if before is None or latest is None:
            return latest if before is None else before
        return max(before, latest)

    def _recorded_high_water(self):
        for r in reversed(self._log()):
            if r["status"] == "committed":
                return _time(r["high_water"])
        return None

    def assert_unique_keys(self, batch: DataFrame) -> None:
        """Raise DuplicateKeyError if any key repeats in ``batch``."""
        dup = batch.groupBy(self.key).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise DuplicateKeyError(f"batch repeats a {self.key}; nothing was written")

    def build(self, batch: DataFrame) -> None:
        """First load: write the whole fact."""
        batch = fact_rows(batch)
        columns = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
        # A build that dies midway leaves no commit record, so the next run
        # builds again and its overwrite replaces any partial files.
        observed, latest = self._write(batch, "overwrite")
        self._append_log(
            uuid.uuid4().hex, "build", "committed", None, columns, latest if observed else None, self._last_months
        )

    def append(self, batch: DataFrame, mark) -> None:
        """Append rows that cannot match a stored key (all later than ``mark``)."""
        columns = self._columns_after(fact_rows(batch))
        rows = self._conform(fact_rows(batch), columns)
        run = uuid.uuid4().hex
        before = self._recorded_high_water()
        self._append_log(run, "append", "started", mark, columns)
        written = self._write(rows, "append")
        if not written[0] and rows.isEmpty():
            # An empty batch may report nothing: then no month was written and the mark stays.
            written, self._last_months = (True, None), []
        self._append_log(
            run, "append", "committed", mark, columns, self._high_water_after(written, before), self._last_months
        )

    def upsert(self, batch: DataFrame, staging: str, mark=None) -> None:
        """Merge ``batch`` by key: replace matching stored rows, insert the rest.

        Only the date partitions the batch touches are read and rewritten. The
        merged partitions are first written to ``staging`` (which cuts the plan
        from the fact's files), then swapped in with a dynamic overwrite.
        """
        self.finish_swaps()
        batch = fact_rows(batch)
        schema = batch.schema
        batch.write.mode("overwrite").option("compression", CODEC).parquet(f"{staging}/batch")
        batch = self.spark.read.schema(schema).parquet(f"{staging}/batch")
        self.assert_unique_keys(batch)
        columns = self._columns_after(batch)
        batch = self._conform(batch, columns)
        if not self.exists():
            self.build(batch)
            return
        batch = batch.withColumn(self.partition_col, pickup_month())
        months = [r[0] for r in batch.select(self.partition_col).distinct().collect()]
        if not months:
            return
        stored = self._read_partitioned().where(F.col(self.partition_col).isin(months))
        stored = self._conform(stored, columns + [(self.partition_col, "string")])
        kept = stored.join(batch.select(self.key), self.key, "left_anti")
        merged = kept.unionByName(batch)
        self._stage(merged, f"{staging}/merged")
        run = uuid.uuid4().hex
        before = None if self.pending() is not None else self._recorded_high_water()
        self._append_log(run, "upsert", "started", mark, columns, staging=f"{staging}/merged")
        self._swap(run, f"{staging}/merged", mark, columns, before)

    def replace_months(self, batch: DataFrame, months, staging: str) -> None:
        """Make ``batch`` the whole content of ``months`` (``yyyy-MM``); other months stay as stored.

        A month that ``batch`` has no row for ends up empty. The rows are first written to
        ``staging``, so a replacement that dies midway is finished by the next load.
        """
        self.finish_swaps()
        columns = self._columns_after(fact_rows(batch))
        rows = self._conform(fact_rows(batch), columns).withColumn(self.partition_col, pickup_month())
        merged = f"{staging}/months"
        self._stage(rows, merged)
        schema = ", ".join(f"`{n}` {t}" for n, t in [*columns, (self.partition_col, "string")])
        found = self.spark.read.schema(schema).parquet(merged).select(self.partition_col).distinct().collect()
        strays = {r[0] for r in found} - set(months)
        if strays:
            raise ValueError(f"the batch has trips of other months: {sorted(strays)}; nothing was replaced")
        run = uuid.uuid4().hex
        self._append_log(run, "replace", "started", None, columns, months=list(months), staging=merged)
        self._swap(run, merged, None, columns, months=list(months))

    def _stage(self, rows: DataFrame, folder: str) -> None:
        """Write whole months into ``folder`` as the fact is to hold them."""
        arranged = rows.sortWithinPartitions(self.partition_col, "pickup_date")
        writer = arranged.write.mode("overwrite").option("compression", CODEC)
        writer.partitionBy(self.partition_col).parquet(folder)

    def _swap(self, run: str, merged: str, mark, columns, before=None, months=()) -> None:
        """Replace the months in the complete folder ``merged`` by its rows; record the commit.

        Those of ``months`` that it has no row for are emptied.
        """
        names = [n for n, _ in columns] + [self.partition_col]
        schema = ", ".join(f"`{n}` {t}" for n, t in [*columns, (self.partition_col, "string")])
        staged = self.spark.read.schema(schema).parquet(merged).select(*names)
        filled = {r[0] for r in staged.select(self.partition_col).distinct().collect()}
        copied = [
            self._write(staged.where(F.col(self.partition_col) == month), "overwrite", month) for month in sorted(filled)
        ]
        written = (
            bool(copied) and all(observed for observed, _ in copied),
            max((latest for _, latest in copied if latest is not None), default=None),
        )
        for month in sorted(set(months) - filled):
            nothing = staged.drop(self.partition_col).limit(0)
            nothing.write.mode("overwrite").parquet(f"{self.path}/{self.partition_col}={month}")
        high = self._high_water_after(written, before) if before is not None else None
        action = "replace" if months else "upsert"
        self._append_log(run, action, "committed", mark, columns, high, filled | set(months))

    def finish_swaps(self) -> None:
        """Finish upserts that died while their months were being replaced.

        Repeating the replacement is harmless: it writes the same months whole.
        """
        for r in self._unfinished():
            if r["staging"]:
                columns = [tuple(c) for c in json.loads(r["columns"])]
                months = json.loads(r["months"]) if r["months"] else ()
                self._swap(r["run_id"], r["staging"], _time(r["mark"]), columns, months=months)


def incremental_candidates(staged: DataFrame, mark) -> DataFrame:
    """Staged rows that can still pass the mark, pruned before any keying.

    Filtering on ``pickup_at > mark`` before deduplication is safe because the
    pickup time is part of the key, and a valid row's pickup lies in its own
    partition, so partitions before the mark's month are skipped outright.
    """
    if mark is None:
        return staged
    period = F.col("partition_year") * 100 + F.col("partition_month")
    return staged.where(
        (period >= mark.year * 100 + mark.month) & (F.col("pickup_at") > zoneless(mark))
    )


def load_fact(store: FactStore, staged: DataFrame, clean_fn, staging: str) -> dict:
    """One run of the fact model over staged bronze rows.

    The first run builds the fact. Later runs load clean trips strictly after
    the mark. If the previous run died midway, this run replays from that run's
    recorded mark as a merge. Returns the mark used and whether it recovered.
    """
    store.finish_swaps()
    pending = store.pending()
    if pending is not None:
        mark = _time(pending["mark"])
        store.upsert(clean_fn(incremental_candidates(staged, mark)), staging, mark)
        store.resolve(pending)
        return {"mark": mark, "recovered": True}
    if not store.exists():
        store.build(clean_fn(staged))
        return {"mark": None, "recovered": False}
    mark = store.mark()
    if mark is None:
        # An existing but empty fact: load everything, as a first build would.
        store.upsert(clean_fn(staged), staging, None)
        return {"mark": None, "recovered": False}
    store.append(clean_fn(incremental_candidates(staged, mark)), mark)
    return {"mark": mark, "recovered": False}


def after_mark(clean: DataFrame, mark) -> DataFrame:
    """Clean trips strictly later than the mark; every trip when there is no mark."""
    return clean if mark is None else clean.where(F.col("pickup_at") > zoneless(mark))


def period_of(month: str) -> tuple[int, int]:
    """``2024-03`` as (2024, 3)."""
    year, number = month.split("-")
    return int(year), int(number)


def reload_months(store: FactStore, staged: DataFrame, months, clean_fn, staging: str) -> None:
    """Bring some bronze months into the fact as they are now, in place of what it has of them.

    A valid trip's pickup lies in the month of the file that delivered it, so a bronze
    month and a month of the fact hold the same trips.
    """
    wanted = period_filter([period_of(m) for m in months], "partition_year", "partition_month")
    store.replace_months(clean_fn(staged.where(wanted)), months, staging)


def load_new_months(store: FactStore, staged: DataFrame, clean_fn, staging: str) -> list:
    """Load the bronze months that the fact has never loaded, in whatever order they arrive.

    Unlike the high-water mark this loses no trip of a month that comes after a later one.
    Stored rows stay as they are. Returns the months loaded.
    """
    store.finish_swaps()
    period = F.format_string("%04d-%02d", "partition_year", "partition_month")
    present = {r[0] for r in staged.select(period).distinct().collect()}
    months = sorted(present - set(store.month_loads() if store.exists() else ()))
    if months:
        reload_months(store, staged, months, clean_fn, staging)
    return months
