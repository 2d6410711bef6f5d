"""Staging: rename and type raw rows without filtering any of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import all_rules_filter, rule_columns
from tripmart.schemas import RULE_NAMES, STAGED_COLUMNS, STAGED_SOURCES


def stage_trips(bronze: DataFrame) -> DataFrame:
    """Bronze trips under staging names; partition strings become integers.

    No row is dropped or changed: NULL, NaN and odd flag text pass through.
    """
    cols = []
    for src, dst in STAGED_SOURCES:
        c = F.col(src)
        if dst in ("partition_year", "partition_month"):
            c = c.cast("int")
        cols.append(c.alias(dst))
    return bronze.select(*cols)


def stage_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup under staging names; text is kept exactly."""
    return zones.select(
        F.col("locationid").alias("zone_id"),
        "borough",
        F.col("zone").alias("zone_name"),
        "service_zone",
    )


def flag_trips(staged: DataFrame) -> DataFrame:
    """Staged trips with one boolean per validity rule, so every rejection is explained."""
    return staged.withColumns(rule_columns())


def passes_all_rules() -> "F.Column":
    """True when every validity rule holds."""
    cond = None
    for c in rule_columns().values():
        cond = c if cond is None else (cond & c)
    return cond


def valid_trips(staged: DataFrame) -> DataFrame:
    """Staged trips that pass all seven rules (the filter runs before any keying)."""
    return staged.where(all_rules_filter())


def quarantine_trips(staged: DataFrame) -> DataFrame:
    """Staged trips failing at least one rule, with the failing rule names in rule order."""
    rules = rule_columns()
    failed = F.filter(
        F.array(*[F.when(~rules[name], F.lit(name)) for name in RULE_NAMES]),
        lambda x: x.isNotNull(),
    )
    return (
        staged.withColumn("failed_rules", failed)
        .where(F.size("failed_rules") > 0)
        .select(*STAGED_COLUMNS, "failed_rules")
    )
