"""Predefined reports and job runs. Each takes a SparkSession and a data directory and returns a DataFrame.

Reports are read-only queries over a lake or an archive. Job runs write tables to a new lake in the
session's checkpoint directory and return the output. Ingestion and streaming runs replay an
archive's history.

The ``sql`` directory has equivalent plain SQL for queries with exact results; the tests compare the two.
"""
