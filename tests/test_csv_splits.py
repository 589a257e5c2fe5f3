"""Test that CSV files read in multiline mode stay splittable if they have no embedded newlines."""

import csv

import pytest

from driftgauge.sources import tables
from tests.compare import assert_rows


@pytest.fixture
def read(spark, tmp_path, monkeypatch):
    """Yield a function that writes rows to one CSV file and reads it back in 4 KB splits."""

    def write_and_read(rows):
        with open(tmp_path / "notes.csv", "w", newline="") as file:
            csv.writer(file).writerows([("id", "note"), *rows])
        table = tables.TableFiles(spark, str(tmp_path / "notes.csv"), multiline=True)
        return table.read("id int, note string")

    monkeypatch.setattr(tables, "stage", lambda df: df)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield write_and_read
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_without_embedded_newlines_is_split_across_partitions(read):
    rows = list(enumerate(["plain", 'a "quoted" word', "one, two", " padded "] * 1000))
    df = read(rows)
    assert max(df.rdd.glom().map(len).collect()) < len(rows) / 10
    assert_rows(df, rows)


@pytest.mark.parametrize("note", ["two\nlines", 'ends with "\n1,"starts'])
def test_embedded_newline_in_large_file_is_preserved(read, note):
    rows = list(enumerate(["plain"] * 2000 + [note] + ["plain"] * 2000))
    assert_rows(read(rows), rows)
