"""WARC read/write round-trip tests. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import datasource as filters
from pyspark.sql.functions import col

from driftgauge.llm.warc.archive import archive_pages, read_warc, restore_pages
from driftgauge.llm.warc.records import encode_record
from driftgauge.llm.warc.source import WarcReader, WarcDataSource, WarcWriter
from tests.compare import assert_rows
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_BODY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
LONG_BODY = " ".join(corpus.random_words(0, 300_000))


def read_locally(path, *predicates, **options):
    """Read all partitions of the WARC source in-process, without launching Spark tasks."""
    reader = WarcReader({"path": str(path), **options})
    assert reader.pushFilters(list(predicates)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def make_warc_records(level):
    record_types = ["warcinfo", "response", "request", "response"]
    for i, record_type in enumerate(record_types):
        uri = {"WARC-Target-URI": f"http://example.com/{i}"} if i else {}
        yield encode_record(
            {"WARC-Type": record_type, **uri}, LONG_BODY[: 9000 * i].encode(), level
        )


def test_archive_round_trips_pages_and_deduplicates_payloads(spark, tmp_path):
    rows = [
        (5, "http://example.com/5", NESTED_WARC_BODY, "revisit", 3),
        (3, "http://example.com/é", NESTED_WARC_BODY, "response", None),
        (3, "http://example.com/é", NESTED_WARC_BODY, "response", None),
        (None, "http://example.com/", NESTED_WARC_BODY, "response", None),
        (1, None, None, "response", None),
        (2, "http://example.com/\r\nWARC-Type: forged", "", "revisit", 1),
        (4, "http://example.com/long", LONG_BODY, "response", None),
        *((i, "http://example.com/hot", "hot", "revisit", 10) for i in range(11, 300)),
        (10, "http://example.com/hot", "hot", "response", None),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA).coalesce(2)
    archive_pages(
        corpus.with_conflicting_columns(pages, "body", "first"),
        str(tmp_path),
        fileBytes=20_000,
    )

    def expected_uri(url):
        return (url or "about:blank").replace("\r\n", "%0D%0A")

    expected = [
        (i, expected_uri(url), *meta, (html or "").encode())
        for i, url, html, *meta in rows
    ]
    assert_rows(restore_pages(spark, str(tmp_path)), expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    digest = base64.b32encode(hashlib.sha1(b"hot").digest())
    assert decompressed.count(b"WARC-Payload-Digest: sha1:" + digest) == 290
    assert decompressed.count(b"\r\n\r\nhot\r\n\r\n") == 1

    predicate = (col("record_type") != "revisit") & col("target_uri").startswith(
        "http:"
    )
    records_df = read_warc(spark, str(tmp_path), predicate, payload=False)
    filtered_df = records_df.filter(col("target_uri").endswith("/hot"))
    assert [row.headers["page-id"] for row in filtered_df.collect()] == ["10"]
    assert len(records_df.collect()) == 5
    assert "StartsWith(target_uri#" not in corpus.get_executed_plan(records_df)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], PAGE_SCHEMA).coalesce(1), str(tmp_path / "new")
    )
    assert restore_pages(spark, str(tmp_path / "new")).collect() == []


@pytest.mark.parametrize(
    "content",
    [
        lambda: b"".join(make_warc_records(None)),
        lambda: b"".join(make_warc_records(3)),
        lambda: b"".join(map(gzip.compress, make_warc_records(None))),
        lambda: gzip.compress(b"".join(make_warc_records(None))),
    ],
    ids=["plain", "own members", "other members", "one member"],
)
def test_filter_pushdown_is_consistent_across_compression_layouts(tmp_path, content):
    (tmp_path / "some.warc").write_bytes(content())
    uri = ("target_uri",)
    cases = [
        ([], [0, 1, 2, 3]),
        ([filters.EqualTo(("record_type",), "response")], [1, 3]),
        ([filters.Not(filters.StringEndsWith(uri, "/1"))], [2, 3]),
        ([filters.Not(filters.In(uri, ("x", None)))], []),
        ([filters.IsNull(uri)], [0]),
        (
            [filters.IsNotNull(uri), filters.LessThan(("content_length",), 25_000)],
            [1, 2],
        ),
    ]
    for predicates, expected_indices in cases:
        payloads = [row["payload"] for row in read_locally(tmp_path, *predicates)]
        assert payloads == [LONG_BODY[: 9000 * i].encode() for i in expected_indices]


def test_skipped_payload_is_not_decompressed(tmp_path):
    # Deliberately corrupt the request record's compressed payload.
    members = list(make_warc_records(3))
    members[2] = members[2][:-2000] + b"\xff" * 2000
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    assert (
        len(read_locally(tmp_path, filters.EqualTo(("record_type",), "response"))) == 2
    )
    assert len(read_locally(tmp_path, payload="false")) == 4
    with pytest.raises(ValueError, match="damaged.warc.gz"):
        read_locally(tmp_path)


@pytest.mark.parametrize("level", [None, 3])
@pytest.mark.parametrize("payload", ["true", "false"])
def test_truncated_file_raises(tmp_path, level, payload):
    (tmp_path / "cut.warc").write_bytes(b"".join(make_warc_records(level))[:-100])
    with pytest.raises(ValueError, match="ends within"):
        read_locally(tmp_path, payload=payload)


def test_parses_folded_repeated_and_custom_headers(tmp_path):
    headers = b"WARC/1.0\nwarc-type: resource\nX-Note: one\n  two\nX-Note: three\n"
    (tmp_path / "old.warc").write_bytes(headers + b"Content-Length: 2\n\nhi\n\n")
    note_filter = filters.StringContains(("x_note",), "two")
    (row,) = read_locally(tmp_path / "old.warc", note_filter, headerColumns="X-Note")
    assert (row["record_type"], row["payload"]) == ("resource", b"hi")
    assert row["x_note"] == "one two, three"


def test_reads_only_committed_files_and_packs_small_files_into_partitions(tmp_path):
    options = {"path": str(tmp_path), "fileBytes": "1", "compression": "none"}
    batch = pa.record_batch(
        {"record_type": ["resource"] * 6, "payload": [b"x" * 1000] * 6}
    )
    writer = WarcWriter(options)
    writer.write(iter([batch]))
    assert read_locally(tmp_path) == []
    writer.commit([writer.write(iter([batch]))])
    assert len(read_locally(tmp_path)) == 6
    partitions = WarcReader({**options, "partitionBytes": "2500"}).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2, 2]
    with pytest.raises(ValueError, match="never overwritten"):
        WarcDataSource(options).writer(None, overwrite=True)
