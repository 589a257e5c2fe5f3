"""The ``warc`` data source for ``spark.read`` and ``DataFrame.write``.

Each row is one WARC record. The main headers have their own columns, ``headers`` maps every
lowercase header name to its value, and HTTP blocks are split into ``http_head`` and ``payload``.
Missing headers are null.

Read options:
    payload         ``false`` skips content blocks and omits ``http_head`` and ``payload``
    headerColumns   comma-separated list of additional headers to expose as columns
    partitionBytes  size limit for packing files into a partition (128 MB); files are never split

Write options:
    compression     ``gzip`` (one gzip member per record) or ``none``
    fileBytes       size at which a task rolls over to a new file (128 MB)

Paths are opened through PyArrow, so they can be local or in HDFS, S3 or GCS. Load a new DataFrame
for each filter, or use :func:`driftgauge.llm.warc.archive.read_warc`, whose docs explain why.
"""

import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as spark_source
from pyspark.sql.types import StructType

from driftgauge.llm.warc.records import Headers, encode_record, read_records, split_http

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2048
_GZIP_LEVEL = 3

_COMPARISON_OPERATORS = {
    spark_source.EqualTo: operator.eq,
    spark_source.GreaterThan: operator.gt,
    spark_source.GreaterThanOrEqual: operator.ge,
    spark_source.LessThan: operator.lt,
    spark_source.LessThanOrEqual: operator.le,
    spark_source.StringStartsWith: str.startswith,
    spark_source.StringEndsWith: str.endswith,
    spark_source.StringContains: operator.contains,
}
_OTHER_FILTERS = (spark_source.In, spark_source.IsNull, spark_source.IsNotNull)


class WarcDataSource(spark_source.DataSource):
    """Reads and writes directories of WARC files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        reader = WarcReader(self.options)
        columns = [f"`{name}` string" for name in reader.header_columns]
        columns += ["content_length long", "headers map<string, string>", "file string"]
        return ", ".join(
            columns + ["http_head binary", "payload binary"] * reader.with_blocks
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten. Use mode 'append'.")
        return WarcWriter(self.options)


class WarcReader(spark_source.DataSourceReader):
    """Reads WARC records, applying pushed-down filters to the headers before decoding a block."""

    def __init__(self, options):
        self.path = options["path"]
        self.with_blocks = options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", _DEFAULT_BYTES))
        extra_headers = re.findall(r"[^,\s]+", options.get("headerColumns", "").lower())
        self.header_columns = {
            name: header.lower() for name, header in HEADER_COLUMNS.items()
        }
        self.header_columns |= {
            re.sub(r"\W", "_", header): header for header in extra_headers
        }
        self.filters: list[spark_source.Filter] = []

    def pushFilters(
        self, filters: list[spark_source.Filter]
    ) -> list[spark_source.Filter]:
        self.filters = [
            condition for condition in filters if self._can_apply(condition)
        ]
        return [condition for condition in filters if not self._can_apply(condition)]

    def partitions(self) -> list[spark_source.InputPartition]:
        filesystem, root = _resolve_filesystem(self.path)
        root_info = filesystem.get_file_info(root)
        files = (
            [root_info] if root_info.is_file else _list_visible_files(filesystem, root)
        )
        file_groups, n_bytes = [[]], 0
        for file in files:
            if file_groups[-1] and n_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                n_bytes = 0
            file_groups[-1].append(file.path)
            n_bytes += file.size
        return [spark_source.InputPartition(group) for group in file_groups]

    def read(self, partition: spark_source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in partition.value:
            try:
                with filesystem.open_input_file(path) as file:
                    records = read_records(file, self._is_wanted, self.with_blocks)
                    yield from (
                        self._as_batch(batch, path) for batch in _batch_records(records)
                    )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"Cannot read {path}: {error}") from error

    def _can_apply(self, condition: spark_source.Filter) -> bool:
        if isinstance(condition, spark_source.Not):
            return self._can_apply(condition.child)
        supported = type(condition) in _COMPARISON_OPERATORS or isinstance(
            condition, _OTHER_FILTERS
        )
        return supported and ".".join(condition.attribute) in (
            *self.header_columns,
            "content_length",
        )

    def _is_wanted(self, headers: Headers) -> bool:
        return all(self._truth(condition, headers) for condition in self.filters)

    def _truth(self, condition: spark_source.Filter, headers: Headers) -> bool | None:
        """Evaluate a filter using SQL three-valued logic, where None means unknown."""
        if isinstance(condition, spark_source.Not):
            child_result = self._truth(condition.child, headers)
            return None if child_result is None else not child_result
        value = self._value(condition.attribute[0], headers)
        if isinstance(condition, spark_source.IsNull | spark_source.IsNotNull):
            return (value is None) == isinstance(condition, spark_source.IsNull)
        if value is None:
            return None
        if isinstance(condition, spark_source.In):
            return value in condition.value or (
                None if None in condition.value else False
            )
        return _COMPARISON_OPERATORS[type(condition)](value, condition.value)

    def _value(self, name: str, headers: Headers) -> str | int | None:
        if name == "content_length":
            return int(headers["content-length"])
        return headers.get(self.header_columns[name])

    def _as_batch(
        self, records: list[tuple[Headers, bytes | None]], path: str
    ) -> pa.RecordBatch:
        def build_column(name: str, dtype: pa.DataType) -> pa.Array:
            return pa.array(
                [self._value(name, headers) for headers, _ in records], dtype
            )

        columns = {
            name: build_column(name, pa.string()) for name in self.header_columns
        }
        columns["content_length"] = build_column("content_length", pa.int64())
        columns["headers"] = pa.array(
            [h for h, _ in records], pa.map_(pa.string(), pa.string())
        )
        columns["file"] = pa.repeat(path, len(records))
        if self.with_blocks:
            heads, payloads = zip(
                *(split_http(*record) for record in records), strict=True
            )
            columns["http_head"] = pa.array(heads, pa.binary())
            columns["payload"] = pa.array(payloads, pa.binary())
        return pa.record_batch(columns)


@dataclass
class WarcCommitMessage(spark_source.WriterCommitMessage):
    """The final names of one task's output files, applied when the job commits."""

    names: list[str]


class WarcWriter(spark_source.DataSourceArrowWriter):
    """Stages files under hidden names, so readers never see output from failed or duplicate tasks."""

    def __init__(self, options):
        self.path = options["path"]
        self.level = {"gzip": _GZIP_LEVEL, "none": None}[
            options.get("compression", "gzip")
        ]
        self.file_bytes = int(options.get("fileBytes", _DEFAULT_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        records = (self._encode(row) for batch in iterator for row in _rows(batch))
        names, record = [], next(records, None)
        while record is not None:
            filesystem.create_dir(root)
            names.append(
                f"part-{uuid.uuid4().hex}.warc{'' if self.level is None else '.gz'}"
            )
            with filesystem.open_output_stream(
                f"{root}/_{names[-1]}", None, 1 << 20
            ) as file:
                while record is not None and file.tell() < self.file_bytes:
                    file.write(record)
                    record = next(records, None)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def _encode(self, row: dict) -> bytes:
        headers = {
            h: row[name]
            for name, h in HEADER_COLUMNS.items()
            if row.get(name) is not None
        }
        reserved_headers = {"content-length", *map(str.lower, headers)}
        for name, value in row.get("headers") or ():
            if name.lower() not in reserved_headers and value is not None:
                headers[name] = value
        head = row.get("http_head")
        payload = row.get("payload") or b""
        block = payload if head is None else head + b"\r\n\r\n" + payload
        return encode_record(headers, block, self.level)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else posixpath.abspath(path))


def _list_visible_files(filesystem: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    """List files recursively, skipping files and directories that start with a dot or underscore."""
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    hidden = re.compile(r"(^|/)[._]")
    files = [
        f
        for f in entries
        if f.is_file and not hidden.search(posixpath.relpath(f.path, root))
    ]
    return sorted(files, key=operator.attrgetter("path"))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _batch_records(records: Iterable[tuple[Headers, bytes | None]]) -> Iterator[list]:
    batch, n_bytes = [], 0
    for headers, block in records:
        batch.append((headers, block))
        n_bytes += len(block or b"")
        if len(batch) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
