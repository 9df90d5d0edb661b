"""Structured Streaming versions of the ingestion and the running reports.

Every query reads a landing folder with Spark's file source, which lists new
files on each trigger and records the files it took in the query's
checkpoint; together with the sinks below this makes each landed file count
exactly once across stops and restarts.
"""
