"""Preprocessing of text corpora and conversations for language model training.

Operators take and return DataFrames. Those that add columns preserve the input columns, but
overwrite any that have the same name as an output column.
"""
