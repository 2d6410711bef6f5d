"""tripmart: a taxi-trip lakehouse built on Spark DataFrames.

Monthly trip files land in a folder, are admitted and written to a bronze table
partitioned by year and month, cleaned into keyed silver trips, loaded into an
incremental fact table, summarised into marts and checked by data tests.
Every step is a DataFrame transformation or a Spark write; see README.md.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers, landing
and bronze), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (tables,
the fact store, the refresh), ``streaming`` and ``jobs`` (runnable jobs).
"""
