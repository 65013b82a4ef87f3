"""Test stored tables, CSV exports, input validation and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from tests.builders import make_dataframe, write_inputs
from tests.compare import assert_same_rows
from wattledger import scratch
from wattledger.errors import InputError
from wattledger.schemas import PANEL_SCHEMA
from wattledger.sources import store as store_module
from wattledger.sources.csv_exports import read_export, write_export
from wattledger.sources.folders import Folder
from wattledger.sources.inputs import check_inputs, check_unique_key


def pairs(spark, **values):
    return spark.createDataFrame(
        pa.table({"key": list(values), "value": list(values.values())})
    )


def test_overwrite_replaces_table_without_affecting_existing_readers(spark, store):
    original_df = store.write("table", pairs(spark, a=1, b=2))
    store.write("table", pairs(spark, c=3))
    assert_same_rows(store.read("table"), [("c", 3)])
    assert_same_rows(original_df, [("a", 1), ("b", 2)])


def test_failed_and_uncommitted_writes_are_not_visible(spark, store):
    table = store.table("table")
    table.replace(pairs(spark, a=1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(4).select(raise_error("stopped").cast("int").alias("key"))
        )
    uncommitted_dir = Path(table.folder.path) / "00000007-full"
    uncommitted_dir.mkdir()
    pq.write_table(
        pa.table({"key": ["half"], "value": [0]}), uncommitted_dir / "part-0.parquet"
    )
    assert_same_rows(store.read("table"), [("a", 1)])
    assert table.superseded() == []

    table.replace(pairs(spark, b=2))
    assert_same_rows(store.read("table"), [("b", 2)])
    assert str(uncommitted_dir) in table.superseded()
    assert not set(table.superseded()) & set(table.locations())


def test_upserts_keep_latest_row_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LIVE_VERSIONS", 3)
    expected = {}
    for step in range(7):
        changes = {"always": step, f"key{step % 4}": step}
        expected |= changes
        table = store.table("table", ["key"])
        table.upsert(pairs(spark, **changes))
        assert_same_rows(table.read(), list(expected.items()))
        assert len(table.locations()) <= 3


def test_read_by_name_deduplicates_on_upsert_key(spark, store):
    store.table("table", ["key"]).upsert(pairs(spark, a=10, b=1))
    store.table("table", ["key"]).upsert(pairs(spark, a=15))
    assert_same_rows(store.read("table"), [("a", 15), ("b", 1)])
    with pytest.raises(ValueError, match="needs its key"):
        store.table("table", ["value"]).upsert(pairs(spark, a=15))


def test_tombstoned_key_stays_deleted_until_upserted_again(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LIVE_VERSIONS", 2)
    steps = [
        ({"a": 1, "b": 2}, "ab"),
        ({"a": 0}, "b"),
        ({"c": 3}, "bc"),
        ({"a": 4}, "abc"),
    ]
    for changes, expected_keys in steps:
        changes_df = pairs(spark, **changes).withColumn(
            store_module.WITHDRAWN, col("value") == 0
        )
        store.table("table", ["key"]).upsert(changes_df)
        assert_same_rows(
            store.read("table").drop("value"), [(key,) for key in expected_keys]
        )


def test_missing_tables_are_reported_in_error(store):
    with pytest.raises(InputError, match="no finished table"):
        store.read("absent")
    with pytest.raises(InputError, match="one, two"):
        store.require(["one", "two"])


def test_csv_export_is_lossless_and_overwrites_previous_export(spark, store):
    states = [
        " a ",
        'q"uo"te',
        "com,ma",
        "new\nline",
        "cr\r\nlf\r",
        "back\\slash\\",
        "#É𝔷",
        "null",
    ]
    fuel_values = (0.1 + 0.2, None, 0.0, -1e-300, 1.7976931348623157e308, 2e23, 5e-324)
    panel_df = make_dataframe(
        spark,
        PANEL_SCHEMA,
        [(s, date(2001, 2, 1), *fuel_values, -(2**62)) for s in states],
    )
    write_export(panel_df.limit(2), store.folder, PANEL_SCHEMA)
    export_dir = Path(write_export(panel_df.coalesce(1), store.folder, PANEL_SCHEMA))
    assert_same_rows(read_export(store.folder, PANEL_SCHEMA), panel_df, 0, 0)
    header, first_row = next(export_dir.glob("*.csv")).read_text().split("\n")[:2]
    assert header == ",".join(PANEL_SCHEMA.names)
    assert first_row.startswith(" a ,2001-02-01,0.30000000000000004,,0.0,")


HEADER = ",".join(PANEL_SCHEMA.names) + "\n"
SWAPPED_HEADER = HEADER.replace("solar,wind", "wind,solar")
CSV_ROW = "VL,2001-01-01,1,2,3,4,5,6,7,8\n"


def test_reads_csv_files_with_different_line_endings(spark, tmp_path):
    text = HEADER + CSV_ROW + CSV_ROW.replace("VL", '"c\rr"')
    (tmp_path / "a.csv").write_bytes(text.encode())
    (tmp_path / "b.csv").write_bytes(text.replace("\n", "\r\n").encode())
    expected = [(state, date(2001, 1, 1), *range(1, 9)) for state in ("VL", "c\rr")] * 2
    assert_same_rows(read_export(Folder(spark, str(tmp_path)), PANEL_SCHEMA), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_file_is_split_across_partitions(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    text = HEADER + CSV_ROW * 99 + CSV_ROW.replace("VL", '"a,""b"""')
    (tmp_path / "panel.csv").write_bytes(text.replace("\n", line_end).encode())
    panel_df = read_export(Folder(spark, str(tmp_path)), PANEL_SCHEMA)
    assert panel_df.select(spark_partition_id()).distinct().count() > 2
    states = ["VL"] * 99 + ['a,"b"']
    assert_same_rows(
        panel_df, [(state, date(2001, 1, 1), *range(1, 9)) for state in states]
    )


def test_csv_read_fails_fast_on_header_mismatch_or_missing_path(spark, tmp_path):
    (tmp_path / "panel.csv").write_text(SWAPPED_HEADER + CSV_ROW)
    with pytest.raises(InputError, match="has the header"):
        read_export(Folder(spark, str(tmp_path / "panel.csv")), PANEL_SCHEMA)
    with pytest.raises(InputError, match="does not exist"):
        read_export(Folder(spark, str(tmp_path / "absent")), PANEL_SCHEMA)


@pytest.mark.parametrize("columns", [["*"], ["state"]])
def test_csv_read_fails_if_any_file_has_mismatched_header(spark, tmp_path, columns):
    (tmp_path / "a.csv").write_text(HEADER + CSV_ROW * 9)
    (tmp_path / "b.csv").write_text(SWAPPED_HEADER + CSV_ROW)
    with pytest.raises(Exception, match="header does not conform"):
        read_export(Folder(spark, str(tmp_path)), PANEL_SCHEMA).select(
            *columns
        ).collect()


def test_input_validation_reports_all_errors(spark, tmp_path):
    write_inputs(tmp_path, fuel_types=[])
    pq.write_table(pa.table({"year": ["2001"]}), tmp_path / "inflation.parquet")
    check_inputs(Folder(spark, str(tmp_path)), ["fuel_types"])
    with pytest.raises(
        InputError, match="census is missing.*year is string.*adj is missing"
    ):
        check_inputs(
            Folder(spark, str(tmp_path)), ["fuel_types", "census", "inflation"]
        )


def test_rejects_duplicate_lookup_key(spark):
    with pytest.raises(InputError, match="year = 2001 occurs 2 times"):
        check_unique_key(
            make_dataframe(spark, "inflation", [(2001, 1), (2001, 2), (2002, 1)]),
            "year",
        )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    for file in scratch.materialize(spark.range(3), "numbers").inputFiles():
        root = spark.conf.get(scratch.CHECKPOINT_SETTING)
        app_id = spark.sparkContext.applicationId
        assert f"{root}/run-{app_id}/numbers-" in file


def test_warns_when_cluster_uses_local_checkpoint_dir():
    conf = {scratch.CHECKPOINT_SETTING: "file:///mnt/scratch"}
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn"))
    with pytest.warns(UserWarning, match="mounted on every executor"):
        scratch.get_scratch_root(session)


@pytest.mark.parametrize(("master", "allowed"), [("local[2]", True), ("yarn", False)])
def test_checkpoint_dir_is_optional_only_in_local_mode(master, allowed):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    if allowed:
        assert Path(scratch.get_scratch_root(session)).is_dir()
    else:
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
            scratch.get_scratch_root(session)
