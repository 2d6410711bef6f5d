"""Structured Streaming versions of ingest, admission, dedup and the live marts.

Every stream keeps its progress and operator state in a checkpoint folder, so a
stopped or crashed query resumes where it left off without losing or repeating
work. Queries run with ``trigger(availableNow=True)``: each start processes what
has arrived and stops, which suits scheduled runs; a long-running deployment
can use a processing-time trigger instead.
"""
