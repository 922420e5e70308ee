"""Tests for atomic table replacement, idempotent writes per label, and SQL access."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from delaylake.session import derive_session
from delaylake.storage.folders import Folder
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import (
    ScratchSpace,
    materialize,
    materialized,
    new_scratch_path,
)
from delaylake.storage.tables import KeyedTable, Table
from tests.support import create_df, collect_sorted_rows, settings

SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, SCHEMA, rows)


def test_unwritten_table_is_empty_with_declared_schema(folder):
    df = Table(folder, SCHEMA).read()
    assert (dict(df.dtypes), df.count()) == (SCHEMA, 0)


def test_append_is_idempotent_per_label_and_create_preserves_rows(folder, pairs):
    table = Table(folder, SCHEMA)
    table.append(pairs(("a", 1), ("a", 1)), "one")
    table.append(pairs(("a", 9)), "one")
    table.create()
    table.append(pairs(("b", 2)), "two")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1), ("b", 2)]


def test_reader_keeps_snapshot_when_table_is_replaced(folder, pairs):
    table = Table(folder, SCHEMA)
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert [Path(path).name for path in table.superseded()] == ["v00000001"]


def test_failed_write_leaves_table_unchanged(spark, folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["key"])
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(4, numPartitions=4).select(
        F.lit("a").alias("key"),
        F.when(F.col("id") < 3, 5).otherwise(F.raise_error("lost")).alias("value"),
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df, "next")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert not table.holds("next")
    assert table.revisions.version == 1


def test_upserts_replace_all_rows_for_key_across_compactions(folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["key"], max_revisions=2)
    table.replace(pairs(("a", 0), ("a", 0), (None, 0), ("untouched", 0)))
    for step in range(1, 6):
        table.upsert(pairs(("a", step), (None, step), (None, -step)), f"step-{step}")
        table.upsert(pairs(("a", 99)), f"step-{step}")
        assert collect_sorted_rows(table.read()) == [
            (None, -step),
            (None, step),
            ("a", step),
            ("untouched", 0),
        ]
        assert len(table.revisions.labels()) <= 3


def test_small_upserts_never_rewrite_a_large_table(spark, folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["key"], max_revisions=1)
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "id AS value"))
    for step in range(3):
        table.upsert(pairs(("7", -step)), f"step-{step}")
    assert table.revisions.version == 1
    assert collect_sorted_rows(table.read().filter("key = '7'")) == [("7", -2)]


def test_catalog_tables_reflect_writes_across_sessions(spark, lake):
    reader_session = spark.newSession()
    table = Lake(spark, lake.root.path).gold.analysis

    def make_analysis_df(**delays):
        rows = [
            {"voyage_id": voyage_id, "delay_hours": hours}
            for voyage_id, hours in delays.items()
        ]
        return create_df(spark, table.schema, rows)

    def query_catalog_table():
        return collect_sorted_rows(
            reader_session.sql(
                "SELECT voyage_id, delay_hours FROM trial_gold.voyage_delay_analysis"
            )
        )

    lake.name_tables(prefix="trial_")
    assert query_catalog_table() == []
    table.replace(make_analysis_df(V1=1, V2=2))
    assert query_catalog_table() == [("V1", 1), ("V2", 2)]
    table.upsert(make_analysis_df(V2=5), "later")
    assert query_catalog_table() == [("V1", 1), ("V2", 5)]
    table.max_revisions = 1
    assert table.compact_if_due()
    table.upsert(make_analysis_df(V1=0), "last")
    assert query_catalog_table() == [("V1", 0), ("V2", 5)]
    assert (
        dict(spark.table("trial_bronze.ais_positions").dtypes)["raw_payload"]
        == "variant"
    )
    assert "voyage_id" not in spark.table("trial_gold.delay_training_data").columns


def test_loading_missing_model_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError, match="no model"):
        lake.gold.delay_model.load()


def test_materialize_writes_to_shared_scratch_directory(spark, pairs):
    materialized_df = materialize(pairs(("a", 1)))
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    assert all(str(scratch_dir) in path for path in materialized_df.inputFiles())


def test_materialized_context_deletes_its_files_on_error(spark, pairs):
    retained_df = materialize(pairs(("a", 1)))
    with pytest.raises(ZeroDivisionError), materialized(pairs(("b", 2))) as temp_df:
        files = temp_df.inputFiles()
        raise ZeroDivisionError
    assert files and not any(Folder(spark, path).exists() for path in files)
    assert collect_sorted_rows(retained_df) == [("a", 1)]


def test_scratch_space_deletes_replaced_table_immediately_and_others_on_exit(
    spark, pairs
):
    def exists(files) -> bool:
        return Folder(spark, files[0]).exists()

    with ScratchSpace() as scratch:
        original_df = scratch.store(pairs(("a", 1)))
        old_files = original_df.inputFiles()
        new_files = scratch.store(original_df, replacing=original_df).inputFiles()
        assert exists(new_files) and not exists(old_files)
    assert not exists(new_files)


def test_derived_session_inherits_config_without_modifying_parent(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        derived_session = derive_session(spark, {partitions_key: 3})
    assert (
        derived_session.conf.get(timezone_key),
        derived_session.conf.get(partitions_key),
    ) == ("Asia/Tokyo", "3")
    assert spark.conf.get(partitions_key) == "8"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert new_scratch_path(
        make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///ck/"}), "x"
    ).startswith("hdfs:///ck/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session(), "x")
