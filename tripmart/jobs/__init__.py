"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

A job reads the tables it needs from the folder, runs the warehouse's operators
and returns the resulting DataFrame. Jobs that store tables write them under a
fresh folder of the cluster's shared ``spark.checkpoint.dir``.
"""
