"""Tests for loading the landing folder. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import io
import json
import os
import threading
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.plans import bronze
from delaylake.sources import framing
from delaylake.sources.datasets import Archive
from delaylake.sources.landing import ReadLimits
from delaylake.sources.restore import restore_files
from delaylake.storage.folders import Folder
from tests.support import (
    ts,
    failing_write,
    create_df,
    collect_sorted_rows,
    write_archive,
    write_files,
)

WHOLE_FILE_LIMITS = ReadLimits()
TINY_SPLIT_LIMITS = ReadLimits(piece_bytes=7)
parametrize_read_limits = pytest.mark.parametrize(
    "limits", [WHOLE_FILE_LIMITS, TINY_SPLIT_LIMITS], ids=["whole", "split"]
)


def collect_payloads(lake):
    return collect_sorted_rows(
        lake.bronze.raw["ais_positions"]
        .read()
        .select("file_path", F.to_json("raw_payload"))
    )


def rejects(lake):
    return collect_sorted_rows(lake.bronze.rejects.read(), "reason", "bad_text")


@parametrize_read_limits
def test_json_load_continues_after_malformed_lines(lake, tmp_path, limits):
    lines = ['{"a":1}', "", '[{"a":2},7,null,[8]]', "[]", "{bad", "  "]
    lines += ['{"a":1,"a":2}', '{"a":3} x', '{"a":1}']
    landing = write_files(tmp_path / "landing", {"ais/f.json": "\r\n".join(lines)})
    bronze.load_landing(lake, landing, limits=limits)
    assert [text for _, text in collect_payloads(lake)] == [
        "7",
        "[8]",
        "null",
        '{"a":1}',
        '{"a":1}',
        '{"a":2}',
    ]
    assert rejects(lake) == [
        ("bad_json", text) for text in ('{"a":1,"a":2}', '{"a":3} x', "{bad")
    ]


def test_files_are_discovered_recursively_by_folder_and_extension(
    spark, lake, tmp_path
):
    matching_files = {
        "ais/day=1/a b+c%20[1]{x}.json": '[\n  {"n": 1},\n  {"n": 2}\n]\n',
        "ais/ais/relevé.json": '{\n  "n": 3\n}',
        "ais/empty.json": "",
    }
    ignored_files = dict.fromkeys(
        ["ais/x.JSON", "ais/x.json.tmp", "archive/ais/x.json", "ais2/x.json"], "{}"
    )
    landing = write_files(tmp_path / "my landing", matching_files | ignored_files)
    report = collect_sorted_rows(bronze.load_and_report(spark, landing, lake.root.path))
    array_path, object_path, _ = matching_files
    assert collect_payloads(lake) == [
        (object_path, '{"n":3}'),
        (array_path, '{"n":1}'),
        (array_path, '{"n":2}'),
    ]
    assert report[:2] == [("ais", 0, 3, 3, 0, 3), ("media", 0, 0, 0, 0, 0)]


@parametrize_read_limits
def test_csv_fields_map_to_schema_by_position(lake, tmp_path, limits):
    malformed_lines = ['"V4"x,1,A,B,,', '"V5,1,A,B,,', "V6,1,A,B,", "V7,1,A,B,,,"]
    invalid_date_line = "V8,1,A,B,2025-06-31 08:00:00,"
    lines = [
        "V0,the,first,line,2025-01-01,2025-01-01",
        'V1,1,"B, C"," the ""old"" quay",2025-06-01T08:00:00+02:00,2025-06-02',
        "",
        'NULL,"NULL","",,NULL,""',
        ' V3 ,null,6" pipe,\\,,',
        *malformed_lines,
        invalid_date_line,
    ]
    landing = write_files(tmp_path / "landing", {"schedules/f.csv": "\r\n".join(lines)})
    bronze.load_landing(lake, landing, limits=limits)
    assert collect_sorted_rows(
        lake.bronze.raw["vessel_schedules"].read(), *schemas.SCHEDULE
    ) == [
        (None,) * 6,
        (" V3 ", "null", '6" pipe', "\\", None, None),
        (
            "V1",
            "1",
            "B, C",
            ' the "old" quay',
            ts("2025-06-01 08:00"),
            ts("2025-06-02"),
        ),
    ]
    assert rejects(lake) == [
        *(("bad_shape", line) for line in malformed_lines),
        ("bad_value", invalid_date_line),
    ]


@parametrize_read_limits
def test_csv_header_must_start_at_byte_0_and_bare_cr_is_preserved(
    lake, tmp_path, limits
):
    landing = write_files(
        tmp_path / "landing",
        {"schedules/f.csv": "\nV1,1,A,B,,\nV2,1,A\rZ,B,,\r\nV3,1,A,B,,"},
    )
    bronze.load_landing(lake, landing, limits=limits)
    loaded_rows = collect_sorted_rows(
        lake.bronze.raw["vessel_schedules"].read(), "voyage_id", "origin_port"
    )
    assert (loaded_rows, rejects(lake)) == (
        [("V1", "A"), ("V2", "A\rZ"), ("V3", "A")],
        [],
    )


JSON_VALUES = st.recursive(
    st.none() | st.floats(allow_nan=False) | st.text('a"[,é', max_size=4),
    lambda children: st.lists(children)
    | st.dictionaries(st.text("ab", max_size=1), children),
    max_leaves=8,
)
FILE_PARTS = st.builds(
    json.dumps,
    JSON_VALUES,
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.just(False),
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(FILE_PARTS | st.text("\r\n ,[]1", max_size=3), max_size=4),
    st.booleans(),
    st.integers(1, 30),
)
def test_records_are_independent_of_split_size(parts, is_json, split_bytes):
    data = "".join(parts).encode()
    expected = framing.read_records(
        io.BytesIO(data), framing.FileSplit(framing.WHOLE_FILE, 0, len(data)), is_json
    )
    with mock.patch.object(framing, "_READ_BYTES", split_bytes):
        splits = framing.compute_file_splits(
            io.BytesIO(data), len(data), is_json, split_bytes
        )
    assert [
        record
        for split in splits
        for record in framing.read_records(io.BytesIO(data), split, is_json)
    ] == expected


def test_indented_70_mib_json_array_loads_fully_across_multiple_tasks(lake, tmp_path):
    records = [{"n": i, "tags": ["a", "x" * 1_050]} for i in range(67_000)]
    bronze.load_landing(
        lake,
        write_files(
            tmp_path / "landing", {"ais/large.json": json.dumps(records, indent=2)}
        ),
    )
    raw_df = lake.bronze.raw["ais_positions"].read()
    assert collect_sorted_rows(
        raw_df.select(F.variant_get("raw_payload", "$.n", "int"))
    ) == [(i,) for i in range(67_000)]
    assert rejects(lake) == [] and len(raw_df.inputFiles()) > 1


@parametrize_read_limits
def test_special_file_names_load_once_and_unreadable_file_is_rejected(
    spark, lake, tmp_path, limits
):
    paths = [
        "ais/.x.json",
        "ais/2025-06-01T08:00:00.json",
        "ais/_late/x.json",
        "ais/_resend.json",
        "ais/a.json/b.json",
    ]
    landing = write_files(
        tmp_path / "landing", dict.fromkeys([*paths, "ais/gone.json"], '"a record"')
    )
    with failing_write(lake.bronze.raw["ais_positions"]), pytest.raises(
        OSError, match="crash"
    ):
        bronze.load_landing(lake, landing, limits=limits)
    os.remove(f"{landing}/ais/gone.json")
    bronze.load_landing(lake, landing, limits=limits)
    report = collect_sorted_rows(bronze.load_and_report(spark, landing, lake.root.path))
    assert collect_payloads(lake) == [(path, '"a record"') for path in paths]
    assert collect_sorted_rows(lake.bronze.rejects.read(), "file_path", "reason") == [
        ("ais/gone.json", "unreadable")
    ]
    assert report[0] == ("ais", 5, 6, 0, 0, 5)


def test_large_backlog_is_written_in_multiple_batches(lake, tmp_path):
    files = {f"ais/{i}.json": str(i) for i in range(10)}
    bronze.load_landing(
        lake, write_files(tmp_path / "landing", files), limits=ReadLimits(batch_bytes=6)
    )
    assert collect_payloads(lake) == list(files.items())
    assert len(lake.bronze.raw["ais_positions"].labels()) == 2


def test_cast_failure_rejects_entire_record(lake, tmp_path):
    notices_json = (
        '[{"doc_id":7,"doc_text":"a\\nb","PORT_CODE":"x"},{"issued_at":"soon"},"text"]'
    )
    files = {
        "port_notices/f.json": notices_json,
        "media/f.json": '{"file_name":"a","size_bytes":"-1"}\n{"file_name":"b","size_bytes":1.5}',
    }
    bronze.load_landing(lake, write_files(tmp_path / "landing", files))
    notices = collect_sorted_rows(
        lake.bronze.raw["port_notices"].read(), *schemas.NOTICE
    )
    assert notices == [(None,) * 4, ("7", None, "a\nb", None)]
    assert collect_sorted_rows(
        lake.bronze.raw["media_files"].read(), "file_name", "size_bytes"
    ) == [("a", -1)]
    assert collect_sorted_rows(
        lake.bronze.rejects.read(), "source", "bad_text", "record_text"
    ) == [
        ("media", "1.5", '{"file_name":"b","size_bytes":1.5}'),
        ("port_notices", "soon", '{"issued_at":"soon"}'),
    ]


@pytest.mark.parametrize("table", ["ais_positions", "rejects", "load_history"])
def test_retry_after_write_failure_loads_records_exactly_once(lake, tmp_path, table):
    landing = write_files(tmp_path / "landing", {"ais/1.json": "1\n{bad"})
    with failing_write(lake.bronze.tables[table]), pytest.raises(
        OSError, match="crash"
    ):
        bronze.load_landing(lake, landing)
    write_files(tmp_path / "landing", {"ais/2.json": "2"})
    assert bronze.load_landing(lake, landing) == 1
    assert collect_payloads(lake) == [("ais/1.json", "1"), ("ais/2.json", "2")]
    assert rejects(lake) == [("bad_json", "{bad")]
    history = collect_sorted_rows(
        lake.bronze.load_history.read(), "file_path", "rows_loaded", "rows_rejected"
    )
    assert history == [("ais/1.json", 1, 1), ("ais/2.json", 1, 0)]


def test_incremental_runs_load_only_new_files_regardless_of_mtime(lake, tmp_path):
    landing = write_files(tmp_path / "landing", {"ais/1.json": "1"})
    bronze.load_landing(lake, landing)
    write_files(tmp_path / "landing", {"ais/1 copy.json": "1"})
    os.utime(f"{landing}/ais/1 copy.json", (1e9, 1e9))
    stop_event = threading.Event()
    stop_event.set()
    with pytest.raises(bronze.LoadCancelledError):
        bronze.load_landing(lake, landing, stop=stop_event)
    assert [bronze.load_landing(lake, landing) for _ in range(2)] == [2, 3]
    raw_table = lake.bronze.raw["ais_positions"]
    assert collect_sorted_rows(raw_table.read(), "file_path", "load_run") == [
        ("ais/1 copy.json", 2),
        ("ais/1.json", 1),
    ]
    assert len(raw_table.labels()) == 2


def test_missing_landing_folder_raises(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        bronze.load_landing(lake, str(tmp_path / "nowhere"))


def test_import_preserves_invalid_json_and_is_idempotent(spark, lake, tmp_path):
    rows = [(text, ts("2025-03-01")) for text in ('{"a":1}', "{bad", None)]
    archive = Archive(spark, write_archive(tmp_path / "archive", ais_positions=rows))
    for _ in range(2):
        bronze.import_raw_tables(archive, lake, ["ais_positions"])
    stored_df = (
        lake.bronze.raw["ais_positions"]
        .read()
        .select(F.to_json("raw_payload"), "unparsed_payload")
    )
    assert collect_sorted_rows(stored_df) == [
        (None, None),
        (None, "{bad"),
        ('{"a":1}', None),
    ]


def test_restore_rejects_path_traversal(spark, tmp_path):
    files_df = create_df(
        spark,
        schemas.ARCHIVE["stage_files"],
        [("ais/../../x.json", ts("2025-06-01"), "{}")],
    )
    with pytest.raises(PythonException, match="outside the landing folder"):
        restore_files(files_df, Folder(spark, str(tmp_path / "landing")))
