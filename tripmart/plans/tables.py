"""Full-refresh tables, by path or in a named catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back.

    The write cuts the plan's lineage: later steps read the stored files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def save_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Replace catalog table ``database.name`` with ``df`` entirely; return it read back."""
    full = f"{database}.{name}"
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    spark: SparkSession = df.sparkSession
    spark.catalog.refreshTable(full)
    return spark.table(full)


def publish_table(stored: DataFrame, database: str, name: str, path: str, partition: str | None = None) -> None:
    """Let users query the Parquet files under ``path`` as ``database.name``.

    The database and the table are created if missing; columns that ``stored`` has gained
    since are added, and new partitions registered. Dropping the table leaves its files.
    """
    spark, full = stored.sparkSession, f"{database}.{name}"
    fields = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if not spark.catalog.tableExists(full):
        columns = ", ".join([*fields.values(), *([f"`{partition}` string"] if partition else [])])
        layout = f" PARTITIONED BY (`{partition}`)" if partition else ""
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet{layout} LOCATION '{path}'")
    else:
        added = [text for column, text in fields.items() if column not in spark.table(full).columns]
        if added:
            spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({', '.join(added)})")
    if partition:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    spark.catalog.refreshTable(full)


def publish_view(spark: SparkSession, df: DataFrame, database: str, name: str, sql_text: str | None = None):
    """Expose a plan to SQL users as a view that stores no data.

    With ``sql_text`` a persistent catalog view is created in ``database`` (it
    reads current data each time it is queried); otherwise a session view.
    """
    if sql_text is not None:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql_text}")
        return spark.table(f"{database}.{name}")
    df.createOrReplaceTempView(name)
    return spark.table(name)
