"""Tests for reading columns by name and for idempotent, fault-tolerant writes."""

import gzip
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, sqrt

from driftgauge.operators.columns import MissingColumnsError
from driftgauge.operators.profile import Profile
from driftgauge.plans import intake_sql
from driftgauge.sources import storage
from driftgauge.sources.baselines import BaselineStore
from driftgauge.sources.deliveries import DeliveryStore
from driftgauge.sources.storage import AppendOnlyTable, KeyedTable, export_csv
from driftgauge.sources.tables import (
    MissingBatchError,
    read_batches,
    read_table,
    write_batches,
)
from tests.awkward import INF, NAN, make_df
from tests.compare import assert_rows, run_sql

KEY_VALUE_SCHEMA = "key int, value string"


def test_each_csv_file_is_read_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text('\ufeff"Hour",V1,note,v1\n1.5,2,x,9\n')
    (input_dir / "b.csv").write_text(
        "v1, hour_of_day,target\r\nNaN,,1\r\n-Infinity,3,0\r\n"
    )
    (input_dir / "c.csv.gz").write_bytes(gzip.compress(b"hour_of_day,v1\n4,5\n"))
    (input_dir / "d.csv").write_text("v1,hour_of_day,target\ninf,6,1.0\n7,8,0.5\n")
    (input_dir / "empty.csv").write_text("")
    df = read_table(
        spark, str(input_dir), "v1 double, hour_of_day double, target int", ["target"]
    )
    labelled_rows = [(NAN, None, 1), (-INF, 3.0, 0), (INF, 6.0, 1)]
    assert_rows(
        df, [*labelled_rows, (2.0, 1.5, None), (5.0, 4.0, None), (7.0, 8.0, None)]
    )


def test_null_markers_are_parsed_and_malformed_values_raise(spark, tmp_path):
    null_lines = "".join(
        f"{na},{na},{na}\n" for na in ("", "NA", "N/A", "null", "NULL", "nan")
    )
    (tmp_path / "gaps.csv").write_text(
        f'x,target,kind\n{null_lines} 1.5,1," Na ""q"""\n'
    )
    schema = "x double, target int, kind string"
    expected = [(None, None, None)] * 5 + [(NAN, None, None), (1.5, 1, ' Na "q"')]
    assert_rows(read_table(spark, str(tmp_path), schema), expected)

    (tmp_path / "typo.csv").write_text("x,target,kind\n1.5.2,0,a\n")
    with pytest.raises(
        Exception, match=r"typo.csv has an unreadable value in column x: 1\.5\.2"
    ):
        read_table(spark, str(tmp_path), schema)


def test_file_format_is_detected_from_content(spark, tmp_path):
    pq.write_table(pa.table({"x": [0.5]}), tmp_path / "no suffix")
    (tmp_path / "long").write_text("x\n" + "2.5\n" * 5000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        counts_df = read_table(spark, str(tmp_path), "x double").groupBy("x").count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(counts_df, [(0.5, 1), (2.5, 5000)])


def test_weekly_batches_are_selected_by_file_name(spark, tmp_path):
    (tmp_path / "week_01.csv").write_text("v1,week\n0.5,1\n")
    (tmp_path / "week_105.csv").write_text("v1\n1.5\n")
    (tmp_path / "week_02.csv.tmp").write_text("v1\n9\n")
    assert_rows(read_batches(spark, str(tmp_path), "v1 double"), [(1, 0.5), (105, 1.5)])

    (tmp_path / "week_03.csv").write_text("v2\n1\n")
    assert_rows(read_batches(spark, str(tmp_path), "v1 double", [105]), [(105, 1.5)])
    with pytest.raises(MissingColumnsError, match="week_03.csv lacks the columns: v1"):
        read_batches(spark, str(tmp_path), "v1 double")
    with pytest.raises(MissingBatchError, match="week 2"):
        read_batches(spark, str(tmp_path), "v1 double", [2])
    with pytest.raises(FileNotFoundError):
        read_batches(spark, str(tmp_path / "nowhere"), "v1 double")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwriting_a_week_preserves_other_weeks(spark, tmp_path, file_format):
    batch_dir = str(tmp_path / "batches")
    schema = "week int, v1 double"
    write_batches(
        make_df(spark, [(-1, 0.1), (2, 0.2), (2, 0.3)], schema), batch_dir, file_format
    )
    write_batches(make_df(spark, [(2, 1 / 3)], schema), batch_dir, file_format)
    assert_rows(read_batches(spark, batch_dir, "v1 double"), [(-1, 0.1), (2, 1 / 3)])


def test_export_csv_overwrites_previous_export_and_sorts_rows(spark, tmp_path):
    export_csv(
        make_df(spark, [(9, "old")], KEY_VALUE_SCHEMA), str(tmp_path), "table", ["key"]
    )
    export_csv(
        make_df(spark, [(10, "b"), (2, "a")], KEY_VALUE_SCHEMA),
        str(tmp_path),
        "table",
        ["key"],
    )
    part_files = sorted((tmp_path / "table.csv").glob("*.csv"))
    assert "".join(path.read_text() for path in part_files) == "key,value\n2,a\n10,b\n"


def test_upsert_replaces_all_rows_for_matching_keys_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "SNAPSHOT_INTERVAL", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().count() == 0
    upserts = (
        [(1, "a"), (1, "b"), (None, "c")],
        [(1, "d")],
        [(2, "e")],
        [(2, "f"), (2, "g")],
        [],
    )
    for rows in upserts:
        table.upsert(make_df(spark, rows, KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(1, "d"), (None, "c"), (2, "f"), (2, "g")])
    assert (
        AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read([3]).count() == 3
    )


def test_upserts_and_snapshots_prune_unaffected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "SNAPSHOT_INTERVAL", 3)
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucket=col("key") % 3
    )
    table.upsert(make_df(spark, [(key, "first") for key in range(6)], KEY_VALUE_SCHEMA))
    # Corrupt bucket 2 so that any attempt to read it fails.
    (bucket_file,) = tmp_path.glob("commit=1/bucket=2/*.parquet")
    original_bytes = bucket_file.read_bytes()
    bucket_file.write_bytes(b"unreadable")
    for rows in [(0, "second")], [(1, "third")], [(0, "fourth")]:
        table.upsert(make_df(spark, rows, KEY_VALUE_SCHEMA))
    assert_rows(
        table.read([0, 1]), [(0, "fourth"), (1, "third"), (3, "first"), (4, "first")]
    )
    bucket_file.write_bytes(original_bytes)
    assert table.read().count() == 6


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    fail_on_last_row_expr = "if(id < 7, 'new', raise_error('stop')) AS value"
    with pytest.raises(PySparkException):
        table.upsert(spark.range(8).selectExpr("id AS key", fail_on_last_row_expr))
    uncommitted_writer = make_df(spark, [(1, "half written")], KEY_VALUE_SCHEMA).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/commit=3")
    assert_rows(table.read(), [(1, "kept")])
    table.upsert(make_df(spark, [(2, "added")], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(1, "kept"), (2, "added")])


def test_delivery_load_is_order_independent_and_recovers_from_failure(
    spark, awkward, tmp_path, monkeypatch
):
    store = DeliveryStore(spark, str(tmp_path))
    deliveries_df = awkward["batch_files"]
    store.load(deliveries_df.filter("file_id = 0"))
    assert_rows(
        store.rows().select("file_path", "v1", "v28"), [("a/week_01.csv", 0.5, 0.5)]
    )

    original_append = AppendOnlyTable.append

    def fail_before_ledger_write(table, df, *partition_by):
        if "n_loaded" in df.columns:
            raise InterruptedError
        return original_append(table, df, *partition_by)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(AppendOnlyTable, "append", fail_before_ledger_write)
        store.load(deliveries_df)
    assert store.rows().count() == 1

    for predicate in ("file_id != 3", "file_id = 3", "true"):
        store.load(deliveries_df.filter(predicate))
    lines = run_sql(
        awkward.data_dir,
        f"SELECT file_path, line_no, verdict FROM ({intake_sql.INGEST_BATCH_FILES})",
    )
    assert_rows(
        store.rows().select("file_path", "line_no"),
        [line[:2] for line in lines if line[2] == "ok"],
    )
    quarantine_df = store.quarantine()
    assert_rows(
        quarantine_df.select("file_path", "line_no", "verdict"),
        [line for line in lines if line[2] != "ok"],
    )
    assert_rows(
        quarantine_df.filter("week = 6").select("raw_line"),
        [("x,1.0",), ("1,1.0",), ("1,0,",)],
    )
    assert store.ledger().filter("file_path = 'a/week_01.csv'").first()[2:] == (
        4,
        2,
        2,
        0,
    )


def test_adding_baseline_version_is_idempotent_and_preserves_profile(spark, tmp_path):
    store = BaselineStore(spark, str(tmp_path))
    version_date = date(2024, 6, 2)
    df = spark.range(50).select(sqrt("id").alias("x"), lit(0).alias("target"))
    store.save_profile("initial", df.limit(5), ["x"])
    first_profile = store.add(version_date, df, ["x"])
    assert (
        store.add(version_date, df.limit(3), ["x"])
        == first_profile
        == Profile.fit(df, ["x"])
    )
    assert store.profile("initial").n_rows == 5
    assert_rows(store.change_log(), [("2024-06-02", version_date, 50, 1)])
