"""Batch jobs that read a dataset, apply operators and write lake tables."""
