"""Inputs for the corpus jobs: a folder of tables and a folder of tokenizer files.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of the
documents (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.storage.folders import Folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"

# Spark's minimum scan split is 4 MiB, but a much smaller amount of compressed text justifies its own task.
_MIN_SCAN_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning it if it is so small that the scan would leave cores idle."""
    location = Folder(spark, folder) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = location.size_bytes()
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 + size_bytes // _MIN_SCAN_BYTES
        else df
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to one of ``num_folds`` folds by the CRC32 of its id, so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
