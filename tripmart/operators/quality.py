"""Data tests: each returns the violating rows, so no row means the test passes.

``check_report`` turns a set of tests into one row per test with a violation
count and a status. Tests whose severity is ``error`` stop a refresh; a
``warn`` test is reported and the run continues.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.combine import side_by_side
from tripmart.schemas import ACCEPTED_PAYMENT_TYPES, AMOUNT_COMPONENTS

RECONCILE_TOLERANCE = 0.01


def value_text(c, data_type: T.DataType):
    """A key value as text: integers in decimal, dates as yyyy-MM-dd."""
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def null_count(df: DataFrame, col: str):
    """Aggregate expression counting NULLs of ``col`` (repeats counted)."""
    return F.count_if(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Each repeated non-NULL value of ``col`` (as text) with its number of occurrences."""
    dtype = df.schema[col].dataType
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(value_text(F.col(col), dtype).alias("value"), "occurrences")
    )


def accepted_values(df: DataFrame, col: str, values=ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    """Each non-NULL value outside ``values`` with its row count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def foreign_codes(child: DataFrame, columns, month: str = "pickup_month") -> DataFrame:
    """How often each foreign key value occurs per month: ``column_name, value, rows`` and the month.

    Lookups can be tested against these few rows in place of the table they come from.
    """
    types = {f.name: f.dataType for f in child.schema.fields}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), value_text(F.col(c), types[c]).alias("value")) for c in columns]
    )
    found = child.select(month, F.explode(pairs).alias("p")).select(month, "p.*").where("value IS NOT NULL")
    return found.groupBy(month, "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def missing_parents(codes: DataFrame, links) -> DataFrame:
    """The ``foreign_codes`` without a parent; ``links`` maps a column to (parent, its key)."""
    known = [
        parent.select(F.lit(c).alias("column_name"), value_text(F.col(key), parent.schema[key].dataType).alias("value"))
        for c, (parent, key) in links.items()
    ]
    tested = codes.where(F.col("column_name").isin(list(links)))
    return tested.join(reduce(DataFrame.unionByName, known), ["column_name", "value"], "left_anti") if known else tested


def relationships(child: DataFrame, key: str, links) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent, for several keys at once.

    ``links`` maps a child column to ``(parent DataFrame, parent column)``. The
    child is scanned once: each row is unpivoted into (column, value text) pairs
    and anti-joined with the union of the parents' key texts. The parents are
    small dimensions, so the planner broadcasts them when their size allows.
    """
    cols = list(links)
    types = {f.name: f.dataType for f in child.schema.fields}
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), value_text(F.col(c), types[c]).alias("value"))
            for c in cols
        ]
    )
    exploded = (
        child.select(key, F.explode(pairs).alias("p"))
        .select(key, "p.column_name", "p.value")
        .where(F.col("value").isNotNull())
    )
    parents = reduce(
        DataFrame.unionByName,
        [
            parent.select(
                F.lit(c).alias("column_name"),
                value_text(F.col(pcol), parent.schema[pcol].dataType).alias("value"),
            )
            .where(F.col("value").isNotNull())
            .distinct()
            for c, (parent, pcol) in links.items()
        ],
    )
    return exploded.join(parents, ["column_name", "value"], "left_anti").select(
        key, "column_name", "value"
    )


def components_sum():
    """The eight fare components added left to right as doubles; NULL if any is NULL."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in AMOUNT_COMPONENTS])


def reconcile_amounts(fact: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Trips whose total is more than ``tolerance`` from the unrounded component sum."""
    parts = components_sum()
    diff = F.abs(F.col("total_amount") - parts)
    return fact.where(diff > tolerance).select(
        "trip_key",
        "total_amount",
        F.round(parts, 2).alias("computed_total"),
        diff.alias("diff"),
    )


def amount_discrepancy_daily(fact: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Per pickup date: trips, unreconciled trips, trips with a NULL component, the rate."""
    parts = components_sum()
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in AMOUNT_COMPONENTS])
    return (
        fact.groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.abs(F.col("total_amount") - parts) > tolerance).alias("unreconciled"),
            F.count_if(any_null).alias("unchecked"),
        )
        .withColumn(
            "pct_unreconciled",
            (F.lit(100.0) * F.col("unreconciled").cast("double") / F.col("trips").cast("double")),
        )
    )


def mart_count(mart: DataFrame):
    """One-row frame with the mart's ``sum(trips)`` (NULL for an empty mart)."""
    return mart.agg(F.sum("trips").cast("bigint").alias("total_trips"))


def reconcile_counts(mart_name: str, mart: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing a mart's summed trips with the fact's row count.

    ``passed`` follows the declared test: only a non-NULL, different sum fails,
    so an empty mart passes. ``strict_passed`` also fails it by treating NULL as 0.
    """
    fct = fact.agg(F.count(F.lit(1)).alias("fct_count"))
    total = F.col("total_trips")
    return side_by_side(mart_count(mart), fct).select(
        F.lit(mart_name).alias("mart_name"),
        total,
        "fct_count",
        F.coalesce(total == F.col("fct_count"), F.lit(True)).alias("passed"),
        (F.coalesce(total, F.lit(0)) == F.col("fct_count")).alias("strict_passed"),
    )


def unknown_codes(fact: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame) -> DataFrame:
    """Fact trips per non-NULL vendor, rate or payment code missing from its lookup.

    The fact is reduced to (kind, code, trips) first, which has a handful of rows,
    so the anti join never sees the fact's size.
    """
    kinds = [
        ("vendor", "vendor_id", vendors, "vendor_id"),
        ("rate", "rate_code_id", rates, "rate_code_id"),
        ("payment", "payment_type_id", payments, "payment_type_id"),
    ]
    pairs = F.array(
        *[F.struct(F.lit(k).alias("code_kind"), F.col(c).cast("bigint").alias("code")) for k, c, _, _ in kinds]
    )
    counts = (
        fact.select(F.explode(pairs).alias("p"))
        .select("p.code_kind", "p.code")
        .where(F.col("code").isNotNull())
        .groupBy("code_kind", "code")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = reduce(
        DataFrame.unionByName,
        [lk.select(F.lit(k).alias("code_kind"), F.col(pc).cast("bigint").alias("code")) for k, _, lk, pc in kinds],
    )
    return counts.join(known, ["code_kind", "code"], "left_anti")


@dataclass
class Check:
    """One data test: a name, a severity and a frame of violating rows."""

    name: str
    violations: DataFrame
    severity: str = "error"
    count_column: str | None = None

    def count_expr(self):
        if self.count_column is None:
            return F.count(F.lit(1))
        return F.coalesce(F.sum(self.count_column), F.lit(0))


def check_report(checks) -> DataFrame:
    """One row per check: name, severity, violation count and pass/warn/error status.

    Each check contributes a one-row aggregate, so only counts reach the driver.
    """
    rows = [
        c.violations.agg(c.count_expr().cast("bigint").alias("violations")).select(
            F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"), "violations"
        )
        for c in checks
    ]
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def report_from_counts(counts: DataFrame, warn_checks=()) -> DataFrame:
    """(check_name, violations) rows to the report: severity and pass/warn/error status."""
    severity = F.when(F.col("check_name").isin(list(warn_checks)), F.lit("warn")).otherwise(F.lit("error"))
    return counts.select(
        "check_name", severity.alias("severity"), F.col("violations").cast("bigint")
    ).withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


class DataTestError(RuntimeError):
    """Raised when an error-severity data test finds violations."""


def raise_on_errors(report_rows) -> None:
    """Raise when any collected report row has status ``error``."""
    failed = [r["check_name"] for r in report_rows if r["status"] == "error"]
    if failed:
        raise DataTestError("data tests failed: " + ", ".join(failed))


def compare_builds(left: DataFrame, right: DataFrame, key: str = "trip_key") -> DataFrame:
    """The keys in which two builds of a table differ, with ``status`` and ``changed_columns``.

    ``status`` is only_left, only_right or changed. ``changed_columns`` names the differing
    columns in order, joined by commas, and is NULL unless the row changed. Two NULLs are
    equal, as are two NaNs; a column that one build lacks is NULL there. Each build must
    hold a key once.
    """
    columns = [c for c in left.columns if c != key] + [c for c in right.columns if c not in left.columns]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns]
        return df.select(key, F.struct(*values).alias(name))

    both = side(left, "left").join(side(right, "right"), key, "full")
    different = [F.when(~F.col("left")[c].eqNullSafe(F.col("right")[c]), F.lit(c)) for c in columns]
    status = (
        F.when(F.col("right").isNull(), "only_left").when(F.col("left").isNull(), "only_right").otherwise("changed")
    )
    compared = both.select(key, status.alias("status"), F.concat_ws(",", *different).alias("changed_columns"))
    changed = F.when(F.col("status") == "changed", F.col("changed_columns"))
    return compared.where("status != 'changed' OR changed_columns != ''").withColumn("changed_columns", changed)
